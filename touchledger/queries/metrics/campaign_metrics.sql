SELECT
    channel, campaign, count() AS reported_days, count() - count(spend) AS days_without_spend,
    fsum(spend) AS total_spend,
    sum(impressions)::BIGINT AS total_impressions,
    sum(clicks)::BIGINT AS total_clicks,
    total_spend / nullif(total_clicks, 0) AS cost_per_click,
    total_clicks / nullif(total_impressions, 0) AS click_through_rate,
    total_spend / nullif(sum(fsum(spend)) OVER (PARTITION BY channel), 0) AS spend_share
FROM clean_ad_spend
GROUP BY channel, campaign
