SELECT *, failures = 0 AS passed
FROM (
    FROM declared_checks
    UNION ALL SELECT 'attribution_credit', 'check_credit_sums_to_one', '', count()
        FROM check_credit_sums_to_one WHERE scope = 'all'
    UNION ALL SELECT 'fact_attribution_credit', 'check_revenue_conserved', '', count()
        FROM check_revenue_conserved WHERE scope = 'all' AND NOT passed
    UNION ALL SELECT 'fact_ad_spend', 'check_spend_fact', '', count()
        FROM check_spend_fact WHERE source_version = 'current' AND NOT passed
    UNION ALL SELECT 'fact_sessions', 'check_session_fact', '', count()
        FROM check_session_fact WHERE source_version = 'current' AND NOT passed
    UNION ALL SELECT 'marketing_performance', 'check_last_touch', '', count() FROM check_last_touch
    UNION ALL SELECT 'marketing_performance', 'check_report_row_count', '', count()
        FROM check_report_row_count WHERE NOT passed
    UNION ALL SELECT 'marketing_performance', 'check_report_totals', '', least(count(), 1)
        FROM check_report_totals WHERE NOT passed
)
