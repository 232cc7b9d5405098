SELECT DISTINCT ON (session_key, event_timestamp, item_position)
    session_key, event_timestamp, item_position, session_date, channel,
    item.item_id, item.item_name, item.item_category, item.price
FROM (
    SELECT
        user_pseudo_id, ga_session_id, event_timestamp,
        unnest(items) AS item, generate_subscripts(items, 1)::BIGINT AS item_position
    FROM flat_events
    WHERE event_name = 'purchase'
)
JOIN session_rollup USING (user_pseudo_id, ga_session_id)
WHERE item NOTNULL
ORDER BY ALL NULLS LAST
