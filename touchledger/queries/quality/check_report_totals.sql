SELECT
    measure, report_value, ifnull(fsum(amount), 0) AS fact_value,
    abs(report_value - fact_value) <= 0.01 AS passed
FROM (
    UNPIVOT (SELECT ifnull(fsum(COLUMNS('^spend$|^sessions$|_usd$')), 0) FROM marketing_performance)
    ON COLUMNS(*) INTO NAME measure VALUE report_value
)
LEFT JOIN (
    SELECT 'spend', spend FROM fact_ad_spend
    UNION ALL SELECT 'sessions', 1 FROM fact_sessions
    UNION ALL SELECT 'purchase_revenue_usd', purchase_revenue_usd FROM fact_sessions
    UNION ALL SELECT attribution_model || '_revenue_usd', attributed_revenue_usd
        FROM fact_attribution_credit
) facts (measure, amount) USING (measure)
GROUP BY 1, 2
