FROM (
    SELECT
        customer_id, visitor AS user_pseudo_id,
        NOT EXISTS (FROM crm_customers c WHERE c.customer_id = l.customer_id) AS unknown_customer,
        visitor NOTNULL AND NOT EXISTS (FROM raw_web_events e WHERE e.user_pseudo_id = visitor)
            AS unknown_user,
        link_rows, last_linked_at
    FROM (
        SELECT
            customer_id, nullif(user_pseudo_id, '') AS visitor, count() AS link_rows,
            timezone('UTC', max(linked_at)) AS last_linked_at
        FROM crm_device_links
        GROUP BY ALL
    ) l
)
WHERE unknown_customer OR unknown_user
