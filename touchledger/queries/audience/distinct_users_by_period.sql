SELECT
    grain,
    CASE grain WHEN 'week' THEN date_trunc('week', session_date)
               WHEN 'month' THEN date_trunc('month', session_date) END::DATE AS period_start,
    all_channels, IF(all_channels, NULL, channel) AS channel,
    count() AS sessions, count(DISTINCT user_pseudo_id) AS users
FROM session_rollup,
    unnest(['week', 'month', 'all']) g (grain), unnest([false, true]) a (all_channels)
GROUP BY 1, 2, 3, 4
