SELECT
    conversion_session_key, channel_key, attribution_model, fsum(credit) AS credit,
    fsum(attributed_revenue_usd) AS attributed_revenue_usd
FROM fact_attribution_credit
GROUP BY ALL
