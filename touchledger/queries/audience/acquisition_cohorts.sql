SELECT
    cohort_week, first_channel,
    (date_trunc('week', session_date)::DATE - cohort_week) // 7 AS week_offset, cohort_users,
    count(DISTINCT user_pseudo_id) AS active_users,
    fsum(purchase_revenue_usd) AS purchase_revenue_usd,
    active_users / cohort_users AS retention
FROM session_rollup
JOIN (
    SELECT *, count() OVER (PARTITION BY cohort_week, first_channel) AS cohort_users
    FROM (
        SELECT DISTINCT ON (user_pseudo_id)
            user_pseudo_id, date_trunc('week', session_date)::DATE AS cohort_week,
            channel AS first_channel
        FROM session_rollup
        ORDER BY session_start_ts, session_key
    )
) USING (user_pseudo_id)
GROUP BY 1, 2, 3, 4
