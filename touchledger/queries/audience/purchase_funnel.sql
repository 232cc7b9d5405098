-- A session is spelled as its step numbers in time order, and a pattern finds steps 1 to k in it.
WITH steps AS (
    SELECT unnest(names) AS event_name, generate_subscripts(names, 1)::BIGINT AS step_number
    FROM (
        SELECT [
            'session_start', 'page_view', 'view_item', 'add_to_cart', 'begin_checkout',
            'add_shipping_info', 'add_payment_info', 'purchase'
        ] AS names
    )
)
SELECT
    *,
    sessions_in_order
        / nullif(lag(sessions_in_order) OVER (PARTITION BY channel ORDER BY step_number), 0)
        AS step_rate
FROM (
    SELECT
        channel, step_number, event_name,
        count() FILTER (contains(spelled, step_number::VARCHAR)) AS sessions_with_event,
        count() FILTER (regexp_matches(spelled, array_to_string(range(1, step_number + 1), '.*')))
            AS sessions_in_order
    FROM session_rollup
    LEFT JOIN (
        SELECT
            user_pseudo_id, ga_session_id,
            string_agg(step_number::VARCHAR, '' ORDER BY event_timestamp, step_number) AS spelled
        FROM clean_events JOIN steps USING (event_name)
        GROUP BY ALL
    ) USING (user_pseudo_id, ga_session_id), steps
    GROUP BY ALL
)
