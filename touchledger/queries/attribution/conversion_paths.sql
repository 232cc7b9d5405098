SELECT
    array_to_string(list_filter(steps, lambda step, i: i = 1 OR step <> steps[i - 1]), ' > ')
        AS channel_path,
    count() AS conversions, fsum(purchase_revenue_usd) AS revenue_usd,
    avg(len(steps)) AS mean_touches,
    avg(epoch(session_start_ts - journey[1].session_start_ts) / 86400) AS mean_days_to_convert
FROM (SELECT *, [ifnull(t.channel, '(unknown)') FOR t IN journey] AS steps FROM journey_lists)
GROUP BY 1
