SELECT DISTINCT ON (spend_date, channel, campaign)
    spend_date, channel, campaign, impressions, clicks, spend
FROM repaired_spend
WHERE revision_id IS NULL
ORDER BY ALL NULLS LAST
