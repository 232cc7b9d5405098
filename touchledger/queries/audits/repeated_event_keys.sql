SELECT
    user_pseudo_id, ga_session_id, event_name, event_timestamp,
    count() AS copies, count(DISTINCT e) AS variants
FROM (SELECT * EXCLUDE (raw_currency, raw_country, items) FROM flat_events) e
GROUP BY ALL
HAVING copies > 1
