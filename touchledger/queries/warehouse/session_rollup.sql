SELECT
    user_pseudo_id || '-' || ga_session_id AS session_key, user_pseudo_id, ga_session_id,
    list_min([e.ga_session_number FOR e IN visit]) AS ga_session_number,
    strptime(list_min([e.event_date FOR e IN visit]), '%Y%m%d')::DATE AS session_date,
    make_timestamp(visit[1].event_timestamp) AS session_start_ts,
    make_timestamp(visit[-1].event_timestamp) AS session_end_ts,
    list_min([(e.event_timestamp, e.channel) FOR e IN visit IF e.channel NOTNULL])[2] AS channel,
    list_min([(e.event_timestamp, e.traffic_source) FOR e IN visit IF e.traffic_source NOTNULL])[2]
        AS traffic_source,
    list_min(
        [(e.event_timestamp, e.device_category) FOR e IN visit IF e.device_category NOTNULL]
    )[2] AS device_category,
    list_min([(e.event_timestamp, e.country) FOR e IN visit IF e.country NOTNULL])[2] AS country,
    len(visit) AS event_count,
    len([1 FOR e IN visit IF e.event_name = 'page_view']) AS page_view_count,
    list_sum([0] || [e.engagement_time_msec FOR e IN visit])::BIGINT AS engagement_time_msec,
    len(bought) > 0 AS has_purchase,
    list_unique([e.transaction_id FOR e IN bought])::BIGINT AS transaction_count,
    list_sum([0::DOUBLE] || [e.purchase_revenue FOR e IN bought]) AS purchase_revenue_usd
FROM (
    SELECT *, [e FOR e IN visit IF e.event_name = 'purchase'] AS bought
    FROM (
        SELECT user_pseudo_id, ga_session_id, list(c ORDER BY event_timestamp) AS visit
        FROM clean_events c
        GROUP BY ALL
    )
)
WHERE session_key NOTNULL
