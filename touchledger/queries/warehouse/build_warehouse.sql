SELECT model, layer, IF(layer = 'staging', 'view', 'table') AS stored_as, row_count, amount_usd
FROM (
    SELECT 'clean_events', 'staging', count(), fsum(purchase_revenue) FROM clean_events
    UNION ALL SELECT 'clean_ad_spend', 'staging', count(), fsum(spend) FROM clean_ad_spend
    UNION ALL SELECT 'session_rollup', 'intermediate', count(), fsum(purchase_revenue_usd)
        FROM session_rollup
    UNION ALL SELECT 'channel_daily_spend', 'intermediate', count(), fsum(spend)
        FROM channel_daily_spend
    UNION ALL SELECT 'channel_daily_sessions', 'intermediate', count(), fsum(purchase_revenue_usd)
        FROM channel_daily_sessions
    UNION ALL SELECT 'attribution_credit', 'intermediate', count(), fsum(attributed_revenue_usd)
        FROM attribution_credit
    UNION ALL SELECT 'dim_channel', 'marts', count(), NULL FROM dim_channel
    UNION ALL SELECT 'dim_date', 'marts', count(), NULL FROM dim_date
    UNION ALL SELECT 'fact_sessions', 'marts', count(), fsum(purchase_revenue_usd)
        FROM fact_sessions
    UNION ALL SELECT 'fact_ad_spend', 'marts', count(), fsum(spend) FROM fact_ad_spend
    UNION ALL SELECT 'fact_attribution_credit', 'marts', count(), fsum(attributed_revenue_usd)
        FROM fact_attribution_credit
    UNION ALL SELECT 'marketing_performance', 'marts', count(), fsum(purchase_revenue_usd)
        FROM marketing_performance
) figures (model, layer, row_count, amount_usd)
