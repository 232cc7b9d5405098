SELECT
    c.channel, attribution_model, fsum(credit) AS attributed_customers,
    fsum(credit * ifnull(lifetime_value_usd, 0)) AS attributed_value_usd
FROM first_conversions
JOIN attribution_credit c ON conversion_session_key = session_key
GROUP BY ALL
