WITH owned AS (
    SELECT s.*, ifnull('household ' || household_id, 'user ' || user_pseudo_id) AS home
    FROM session_rollup s LEFT JOIN stitch_identities USING (user_pseudo_id)
)
SELECT
    channel, count() AS touches, count() FILTER (elsewhere) AS other_device_touches,
    fsum(revenue * (p = 1)::INT) AS first_touch_revenue_usd,
    fsum(revenue * (p = n)::INT) AS last_touch_revenue_usd,
    fsum(revenue / n) AS linear_revenue_usd,
    fsum(revenue * IF(n < 3, 1 / n, IF(p BETWEEN 2 AND n - 1, 0.2 / (n - 2), 0.4)))
        AS position_based_revenue_usd
FROM (
    SELECT
        t.channel, c.purchase_revenue_usd AS revenue,
        t.user_pseudo_id <> c.user_pseudo_id AS elsewhere,
        rank() OVER (journey ORDER BY t.session_start_ts, t.session_key) AS p,
        count() OVER journey AS n
    FROM owned c, owned t
    WHERE c.has_purchase AND t.home = c.home AND t.session_start_ts <= c.session_start_ts
    WINDOW journey AS (PARTITION BY c.session_key)
)
GROUP BY ALL
