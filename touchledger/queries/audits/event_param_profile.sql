SELECT
    p.key AS param_key,
    CASE WHEN p.value.string_value NOTNULL THEN 'string_value'
         WHEN p.value.int_value NOTNULL THEN 'int_value'
         WHEN p.value.double_value NOTNULL THEN 'double_value'
         ELSE 'none' END AS value_slot,
    count() AS entry_count, count(DISTINCT event_number) AS event_count,
    strptime(min(event_date), '%Y%m%d')::DATE AS first_date,
    strptime(max(event_date), '%Y%m%d')::DATE AS last_date,
    count(DISTINCT event_number) / (SELECT count() FROM raw_web_events) AS event_share
FROM (
    SELECT event_number, event_date, unnest(event_params) AS p
    FROM (SELECT *, row_number() OVER () AS event_number FROM raw_web_events)
)
WHERE p NOTNULL
GROUP BY 1, 2
