SELECT
    d::DATE AS date_day, year(d) AS year_number, month(d) AS month_number,
    monthname(d) AS month_name, isodow(d) AS day_of_week_number, dayname(d) AS day_of_week_name,
    date_trunc('week', d)::DATE AS week_start_date, dayname(d) LIKE 'S%' AS is_weekend
FROM (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY)) AS d
    FROM (
        SELECT session_date AS seen FROM channel_daily_sessions
        UNION SELECT spend_date FROM channel_daily_spend
    )
)
