WITH scopes AS (SELECT unnest(['all', 'reported']) AS scope),
handed_out AS (
    SELECT scope, attribution_model, fsum(attributed_revenue_usd) AS amount
    FROM fact_attribution_credit, scopes
    WHERE scope = 'all' OR channel_key NOTNULL
    GROUP BY ALL
)
SELECT *, abs(actual_value - expected_value) <= 0.01 AS passed
FROM (
    SELECT *, (SELECT fsum(purchase_revenue_usd) FILTER (has_purchase) FROM fact_sessions)
    FROM handed_out
    UNION ALL
    SELECT scope, 'expected_4_models', count(attribution_model), 4
    FROM scopes LEFT JOIN handed_out USING (scope)
    GROUP BY scope
) compared (scope, check_name, actual_value, expected_value)
