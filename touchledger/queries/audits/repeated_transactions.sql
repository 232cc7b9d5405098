SELECT
    transaction_id, len(amounts) AS purchase_events, sessions,
    list_sum(amounts) AS booked_revenue_usd, list_sum(amounts[2:]) AS excess_revenue_usd
FROM (
    SELECT
        transaction_id, count(DISTINCT user_pseudo_id || ' ' || ga_session_id) AS sessions,
        list(ifnull(purchase_revenue, 0) ORDER BY event_timestamp, ifnull(purchase_revenue, 0) DESC)
            AS amounts
    FROM clean_events
    WHERE event_name = 'purchase' AND transaction_id NOTNULL
    GROUP BY ALL
)
WHERE len(amounts) > 1
