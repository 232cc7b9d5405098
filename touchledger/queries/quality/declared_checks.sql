-- The failures of the declared checks, as one map of 'type columns' to a count per model.
SELECT
    model, split_part(result.key, ' ', 1) AS check_type,
    split_part(result.key, ' ', 2) AS column_names, ifnull(result.value, 0)::BIGINT AS failures
FROM (SELECT model, unnest(map_entries(results)) AS result FROM (
    SELECT 'clean_events', MAP {
        'not_null event_name': count() - count(event_name),
        'not_null event_date': count() - count(event_date),
        'not_null event_timestamp': count() - count(event_timestamp),
        'not_null ga_session_id': count() - count(ga_session_id),
        'not_null channel': count() - count(channel),
        'not_null country': count() - count(country),
        'accepted_values event_name':
            count(DISTINCT event_name) FILTER (event_name NOT IN event_names),
        'accepted_values channel': count(DISTINCT channel) FILTER (channel NOT IN channels),
        'accepted_values currency': count(DISTINCT currency) FILTER (currency <> 'USD'),
        'unique_combination user_pseudo_id,ga_session_id,event_name,event_timestamp':
            count() FILTER (nth = 2)
    }
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_timestamp, event_name, user_pseudo_id, ga_session_id
        ) AS nth
        FROM clean_events
    ) JOIN accepted_lists ON true

    UNION ALL SELECT 'clean_ad_spend', MAP {
        'not_null spend_date': count() - count(spend_date),
        'not_null channel': count() - count(channel),
        'accepted_values channel': count(DISTINCT channel) FILTER (channel NOT IN spend_channels),
        'accepted_range spend': count() FILTER (spend < 0),
        'unique_combination spend_date,channel,campaign': count() FILTER (nth = 2)
    }
    FROM (
        SELECT *, row_number() OVER (PARTITION BY spend_date, channel, campaign) AS nth
        FROM clean_ad_spend
    ), accepted_lists

    UNION ALL SELECT 'session_rollup', MAP {
        'not_null session_key': count() - count(session_key),
        'not_null user_pseudo_id': count() - count(user_pseudo_id),
        'not_null session_start_ts': count() - count(session_start_ts),
        'unique session_key': count(session_key) FILTER (nth = 2)
    }
    FROM (SELECT *, row_number() OVER (PARTITION BY session_key) AS nth FROM session_rollup)

    UNION ALL SELECT 'channel_daily_spend', MAP {
        'not_null spend_date': count() - count(spend_date),
        'not_null channel': count() - count(channel),
        'unique_combination spend_date,channel': count() FILTER (nth = 2)
    }
    FROM (
        SELECT *, row_number() OVER (PARTITION BY spend_date, channel) AS nth
        FROM channel_daily_spend
    )

    UNION ALL SELECT 'channel_daily_sessions', MAP {
        'not_null session_date': count() - count(session_date),
        'not_null channel': count() - count(channel),
        'unique_combination session_date,channel': count() FILTER (nth = 2)
    }
    FROM (
        SELECT *, row_number() OVER (PARTITION BY session_date, channel) AS nth
        FROM channel_daily_sessions
    )

    UNION ALL SELECT 'attribution_credit', MAP {
        'not_null credit_key': count() - count(credit_key),
        'not_null channel': count() - count(channel),
        'unique credit_key': count(credit_key) FILTER (nth = 2),
        'accepted_values attribution_model':
            count(DISTINCT attribution_model) FILTER (attribution_model NOT IN model_names)
    }
    FROM (SELECT *, row_number() OVER (PARTITION BY credit_key) AS nth FROM attribution_credit),
        accepted_lists

    UNION ALL SELECT 'dim_channel', MAP {
        'not_null channel_key': count() - count(channel_key),
        'not_null channel_name': count() - count(channel_name),
        'not_null channel_type': count() - count(channel_type),
        'unique channel_key': count(channel_key) FILTER (nth_key = 2),
        'unique channel_name': count(channel_name) FILTER (nth_name = 2),
        'accepted_values channel_name':
            count(DISTINCT channel_name) FILTER (channel_name NOT IN channels),
        'accepted_values channel_type':
            count(DISTINCT channel_type) FILTER (channel_type NOT IN channel_types)
    }
    FROM (
        SELECT
            *, row_number() OVER (PARTITION BY channel_key) AS nth_key,
            row_number() OVER (PARTITION BY channel_name) AS nth_name
        FROM dim_channel
    ), accepted_lists

    UNION ALL SELECT 'dim_date', MAP {
        'not_null date_day': count() - count(date_day),
        'unique date_day': count(date_day) FILTER (nth = 2)
    }
    FROM (SELECT *, row_number() OVER (PARTITION BY date_day) AS nth FROM dim_date)

    UNION ALL SELECT 'fact_sessions', MAP {
        'not_null session_key': count() - count(session_key),
        'not_null channel_key': count() - count(channel_key),
        'not_null session_date': count() - count(session_date),
        'unique session_key': count(session_key) FILTER (nth = 2),
        'relationships channel_key':
            count(channel_key) FILTER (channel_key NOT IN (SELECT channel_key FROM dim_channel)),
        'relationships session_date':
            count(session_date) FILTER (session_date NOT IN (SELECT date_day FROM dim_date))
    }
    FROM (SELECT *, row_number() OVER (PARTITION BY session_key) AS nth FROM fact_sessions)

    UNION ALL SELECT 'fact_ad_spend', MAP {
        'not_null channel_key': count() - count(channel_key),
        'not_null spend_date': count() - count(spend_date),
        'unique_combination spend_date,channel_key': count() FILTER (nth = 2),
        'accepted_range spend': count() FILTER (spend < 0),
        'relationships channel_key':
            count(channel_key) FILTER (channel_key NOT IN (SELECT channel_key FROM dim_channel)),
        'relationships spend_date':
            count(spend_date) FILTER (spend_date NOT IN (SELECT date_day FROM dim_date))
    }
    FROM (
        SELECT *, row_number() OVER (PARTITION BY spend_date, channel_key) AS nth FROM fact_ad_spend
    )

    UNION ALL SELECT 'fact_attribution_credit', MAP {
        'not_null credit_key': count() - count(credit_key),
        'not_null attribution_model': count() - count(attribution_model),
        'not_null conversion_session_key': count() - count(conversion_session_key),
        'not_null touch_session_key': count() - count(touch_session_key),
        'not_null channel_key': count() - count(channel_key),
        'not_null touch_date': count() - count(touch_date),
        'unique credit_key': count(credit_key) FILTER (nth = 2),
        'accepted_values attribution_model':
            count(DISTINCT attribution_model) FILTER (attribution_model NOT IN model_names),
        'relationships conversion_session_key': count(conversion_session_key)
            FILTER (conversion_session_key NOT IN (SELECT session_key FROM fact_sessions)),
        'relationships touch_session_key': count(touch_session_key)
            FILTER (touch_session_key NOT IN (SELECT session_key FROM fact_sessions)),
        'relationships channel_key':
            count(channel_key) FILTER (channel_key NOT IN (SELECT channel_key FROM dim_channel)),
        'relationships touch_date':
            count(touch_date) FILTER (touch_date NOT IN (SELECT date_day FROM dim_date))
    }
    FROM (
        SELECT *, row_number() OVER (PARTITION BY credit_key) AS nth FROM fact_attribution_credit
    ), accepted_lists

    UNION ALL SELECT 'marketing_performance', MAP {
        'not_null channel_key': count() - count(channel_key),
        'not_null date_day': count() - count(date_day),
        'not_null channel_name': count() - count(channel_name),
        'not_null channel_type': count() - count(channel_type),
        'not_null sessions': count() - count(sessions),
        'not_null purchase_revenue_usd': count() - count(purchase_revenue_usd),
        'unique_combination date_day,channel_key': count() FILTER (nth = 2),
        'accepted_values channel_type':
            count(DISTINCT channel_type) FILTER (channel_type NOT IN channel_types),
        'relationships channel_key':
            count(channel_key) FILTER (channel_key NOT IN (SELECT channel_key FROM dim_channel)),
        'relationships date_day':
            count(date_day) FILTER (date_day NOT IN (SELECT date_day FROM dim_date))
    }
    FROM (
        SELECT *, row_number() OVER (PARTITION BY date_day, channel_key) AS nth
        FROM marketing_performance
    ), accepted_lists
) per_model (model, results))
