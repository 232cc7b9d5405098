SELECT
    channel_key, date_day, channel_name, channel_type, month_name, day_of_week_name,
    week_start_date, sum(spend) AS spend, sum(COLUMNS('impressions|clicks'))::BIGINT,
    ifnull(sum(sessions), 0)::BIGINT AS sessions,
    ifnull(sum(converting_sessions), 0)::BIGINT AS purchasing_sessions,
    ifnull(sum(COLUMNS('_revenue_usd$')), 0)
FROM (FROM dim_channel, (FROM dim_date))
LEFT JOIN (
    SELECT * RENAME (spend_date AS booked_on) FROM channel_daily_spend
    UNION ALL BY NAME SELECT * RENAME (session_date AS booked_on) FROM channel_daily_sessions
    UNION ALL BY NAME SELECT * RENAME (touch_date AS booked_on) FROM revenue_by_touch_day
) ON channel = channel_name AND booked_on = date_day
GROUP BY ALL
