-- Each customer's earliest purchasing session.
SELECT DISTINCT ON (customer_id) *
FROM session_rollup
JOIN (
    SELECT DISTINCT ON (user_pseudo_id) *
    FROM crm_device_links JOIN crm_customers USING (customer_id)
    ORDER BY customer_id
) USING (user_pseudo_id)
WHERE has_purchase
ORDER BY session_start_ts, session_key
