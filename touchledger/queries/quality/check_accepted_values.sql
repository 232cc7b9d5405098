SELECT model, column_name, bad_value, count() AS row_count
FROM (
    SELECT 'clean_events', 'event_name', event_name, event_names
        FROM clean_events JOIN accepted_lists ON true
    UNION ALL SELECT 'clean_events', 'channel', channel, channels FROM clean_events, accepted_lists
    UNION ALL SELECT 'clean_events', 'currency', currency, ['USD'] FROM clean_events
    UNION ALL SELECT 'clean_ad_spend', 'channel', channel, spend_channels
        FROM clean_ad_spend, accepted_lists
) checked (model, column_name, bad_value, allowed)
WHERE NOT list_contains(allowed, bad_value)
GROUP BY ALL
