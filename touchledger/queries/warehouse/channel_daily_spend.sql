SELECT
    spend_date, channel, fsum(spend) AS spend, sum(COLUMNS('impressions|clicks'))::BIGINT,
    list_unique(list(campaign))::BIGINT AS campaign_count
FROM clean_ad_spend
GROUP BY ALL
