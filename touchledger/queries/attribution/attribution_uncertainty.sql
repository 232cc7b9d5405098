SELECT
    channel, attribution_model, fsum(revenue) AS attributed_revenue_usd,
    sqrt(count() * var_pop(revenue)) AS standard_error
FROM (
    SELECT user_pseudo_id, channel, attribution_model, fsum(attributed_revenue_usd) AS revenue
    FROM (
        FROM attribution_credit
        UNION ALL BY NAME
        SELECT *, 0::DOUBLE AS attributed_revenue_usd
        FROM (SELECT DISTINCT user_pseudo_id FROM session_rollup),
            (SELECT DISTINCT channel, attribution_model FROM attribution_credit)
    )
    GROUP BY ALL
)
GROUP BY ALL
