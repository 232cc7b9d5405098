SELECT
    touch.channel AS channel, touch.session_date AS touch_date,
    fsum(credit) AS attributed_conversions,
    fsum(credit * purchase_revenue_usd) AS attributed_revenue_usd
FROM (
    SELECT *, weight / sum(weight) OVER (PARTITION BY session_key) AS credit
    FROM (
        SELECT *, pow(0.5, epoch(session_start_ts - touch.session_start_ts) / 86400 / 7) AS weight
        FROM journey_pairs
    )
)
GROUP BY 1, 2
