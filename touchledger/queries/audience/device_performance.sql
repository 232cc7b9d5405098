SELECT
    device_category, device_operating_system, browser, count() AS sessions,
    count(DISTINCT user_pseudo_id) AS users, count() FILTER (has_purchase) AS purchasing_sessions,
    fsum(purchase_revenue_usd) AS purchase_revenue_usd,
    avg(engagement_time_msec) AS mean_engagement_msec,
    avg(has_purchase::INT) AS session_conversion_rate
FROM session_rollup
JOIN (
    SELECT
        user_pseudo_id, ga_session_id,
        first(device_operating_system ORDER BY event_timestamp, device_operating_system)
            FILTER (device_operating_system NOTNULL) AS device_operating_system,
        first(browser ORDER BY event_timestamp, browser) FILTER (browser NOTNULL) AS browser
    FROM clean_events
    GROUP BY 1, 2
) USING (user_pseudo_id, ga_session_id)
GROUP BY ALL
