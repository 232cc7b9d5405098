SELECT
    channel_name, total_spend,
    count(customer_id) - count() FILTER (first_order_date < session_date) AS new_customers,
    count() FILTER (first_order_date < session_date) AS returning_customers,
    total_spend / nullif(new_customers, 0) AS acquisition_cost
FROM (SELECT channel_name, fsum(spend) AS total_spend FROM marketing_performance GROUP BY ALL)
LEFT JOIN first_conversions ON channel IS NOT DISTINCT FROM channel_name
GROUP BY 1, 2
