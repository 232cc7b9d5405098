WITH staged AS (
    SELECT 1 AS stage_number, event_name, purchase_revenue FROM flat_events
    UNION ALL SELECT 2, event_name, purchase_revenue FROM clean_events
    UNION ALL SELECT 3, event_name, purchase_revenue FROM clean_events WHERE user_pseudo_id NOTNULL
    UNION ALL
    SELECT unnest(IF(s.channel IS NULL, [4], [4, 5])), event_name, purchase_revenue
    FROM clean_events JOIN session_rollup s USING (user_pseudo_id, ga_session_id)
)
SELECT *, ifnull(lag(event_count) OVER (ORDER BY stage_number) - event_count, 0) AS events_lost
FROM (
    SELECT
        stage_number,
        ['raw', 'deduplicated', 'with_user', 'with_session', 'reported'][stage_number] AS stage,
        count(event_name) AS event_count,
        count() FILTER (event_name = 'purchase') AS purchase_events,
        ifnull(fsum(purchase_revenue) FILTER (event_name = 'purchase'), 0) AS revenue_usd
    FROM range(1, 6) stages (stage_number) LEFT JOIN staged USING (stage_number)
    GROUP BY 1
)
