-- Each model's revenue per channel and day of the touch.
SELECT
    touch.channel AS channel, touch.session_date AS touch_date,
    fsum(purchase_revenue_usd * COLUMNS('^(first_touch|last_touch|linear|position_based)$'))
        AS '\1_revenue_usd'
FROM journey_pairs
JOIN credit_scale USING (n, p)
GROUP BY 1, 2
