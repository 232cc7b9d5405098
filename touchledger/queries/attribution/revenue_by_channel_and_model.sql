SELECT channel, fsum(COLUMNS('_revenue_usd$'))
FROM revenue_by_touch_day
GROUP BY channel
