SELECT
    user_pseudo_id, ga_session_id, event_name, event_timestamp,
    fault[1] AS column_name, fault[2] AS check_type, fault[3] AS bad_value
FROM (
    SELECT *, unnest([
        IF(ga_session_id IS NULL, ['ga_session_id', 'not_null'], NULL),
        IF(channel IS NULL, ['channel', 'not_null'], NULL),
        IF(country IS NULL, ['country', 'not_null'], NULL),
        IF(event_name NOT IN event_names, ['event_name', 'accepted_values', event_name], NULL),
        IF(channel NOT IN channels, ['channel', 'accepted_values', channel], NULL)
    ]) AS fault
    FROM clean_events JOIN accepted_lists ON true
)
WHERE fault NOTNULL
