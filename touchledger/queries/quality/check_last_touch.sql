SELECT channel_key, date_day, COLUMNS('^(purchase|last_touch)_revenue_usd$')
FROM marketing_performance
WHERE last_touch_revenue_usd - purchase_revenue_usd NOT BETWEEN -0.01 AND 0.01
