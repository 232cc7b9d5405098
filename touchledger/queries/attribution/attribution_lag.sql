SELECT
    touch.channel AS channel, session_date - touch.session_date AS lag_days, count() AS touches,
    fsum(purchase_revenue_usd * COLUMNS('^(first_touch|last_touch|linear|position_based)$'))
        AS '\1_revenue_usd'
FROM journey_pairs
JOIN credit_scale USING (n, p)
GROUP BY 1, 2
