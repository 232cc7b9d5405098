SELECT
    source_version, fact_rows, source_rows, fact_revenue, source_revenue,
    fact_rows = source_rows AND ifnull(abs(fact_revenue - source_revenue), 0) <= 0.001 AS passed
FROM (SELECT count(), fsum(purchase_revenue_usd) FROM fact_sessions) f (fact_rows, fact_revenue), (
    SELECT 'current', count(), fsum(purchase_revenue_usd) FROM session_rollup
    UNION ALL SELECT 'with_late', count(), fsum(purchase_revenue_usd) FROM rebuilt_session_rollup
) s (source_version, source_rows, source_revenue)
