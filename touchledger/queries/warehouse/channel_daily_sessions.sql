SELECT
    session_date, channel, count() AS sessions,
    list_unique(list(user_pseudo_id))::BIGINT AS users,
    count() FILTER (ga_session_number = 1) AS first_sessions,
    count() FILTER (has_purchase) AS converting_sessions,
    fsum(purchase_revenue_usd) AS purchase_revenue_usd
FROM session_rollup
GROUP BY ALL
