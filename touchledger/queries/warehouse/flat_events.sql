-- Every raw event, flattened and repaired, with its copies and a few raw values still there.
SELECT
    event_date::VARCHAR AS event_date, event_timestamp, event_name,
    IF(user_pseudo_id = '', NULL, user_pseudo_id) AS user_pseudo_id,
    user_first_touch_timestamp,
    device['category'] AS device_category,
    device['operating_system'] AS device_operating_system,
    device['web_info']['browser'] AS browser,
    list_aggregate(
        [upper(word[1]) || lower(word[2:]) FOR word IN string_split(geo['country'], ' ')],
        'string_agg', ' '
    ) AS country,
    geo['city'] AS city,
    traffic_source['medium'] AS channel,
    traffic_source['source'] AS traffic_source,
    slots[list_position(names, 'ga_session_id')].int_value AS ga_session_id,
    slots[list_position(names, 'ga_session_number')].int_value AS ga_session_number,
    slots[list_position(names, 'page_location')].string_value AS page_location,
    slots[list_position(names, 'page_title')].string_value AS page_title,
    slots[list_position(names, 'engagement_time_msec')].int_value AS engagement_time_msec,
    slots[list_position(names, 'discount_code')].string_value AS discount_code,
    ecommerce['transaction_id'] AS transaction_id,
    ecommerce['purchase_revenue'] AS purchase_revenue,
    slots[list_position(names, 'value')].double_value AS event_value_usd,
    slots[list_position(names, 'currency')].string_value AS raw_currency,
    IF(raw_currency IS NULL, NULL, 'USD') AS currency,
    geo['country'] AS raw_country,
    items
FROM (
    SELECT *, [p.key FOR p IN event_params] AS names, [p.value FOR p IN event_params] AS slots
    FROM raw_web_events
)
