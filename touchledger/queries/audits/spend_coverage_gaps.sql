SELECT
    channel_name, min(date_day) AS gap_start, max(date_day) AS gap_end, count() AS gap_days,
    count() - count(spend_date) AS days_without_rows, sum(sessions)::BIGINT AS sessions,
    fsum(purchase_revenue_usd) AS purchase_revenue_usd
FROM (
    SELECT
        r.*, f.spend_date,
        date_day - (row_number() OVER (PARTITION BY r.channel_key ORDER BY date_day))::INT AS run
    FROM marketing_performance r
    LEFT JOIN fact_ad_spend f ON f.channel_key = r.channel_key AND spend_date = date_day
    WHERE r.spend IS NULL
        AND r.channel_key IN (SELECT channel_key FROM dim_channel WHERE has_ad_spend)
)
GROUP BY channel_name, run
