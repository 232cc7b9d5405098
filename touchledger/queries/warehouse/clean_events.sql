SELECT DISTINCT ON (event_timestamp, event_name, user_pseudo_id, ga_session_id)
    * EXCLUDE (raw_currency, raw_country, items)
FROM flat_events
ORDER BY ALL NULLS LAST
