WITH RECURSIVE
    links AS (
        SELECT DISTINCT customer_id, user_pseudo_id FROM crm_device_links WHERE user_pseudo_id <> ''
    ),
    reach (user_pseudo_id, customer_id) AS (
        SELECT user_pseudo_id, customer_id FROM links
        UNION
        SELECT reach.user_pseudo_id, other.customer_id
        FROM reach
        JOIN links own ON own.customer_id = reach.customer_id
        JOIN links other ON other.user_pseudo_id = own.user_pseudo_id
    )
SELECT
    user_pseudo_id, min(customer_id) AS household_id, count() AS customer_count,
    count() OVER (PARTITION BY min(customer_id)) AS device_count
FROM reach
GROUP BY user_pseudo_id
