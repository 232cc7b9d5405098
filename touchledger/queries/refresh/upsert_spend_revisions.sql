SELECT DISTINCT ON (spend_date, channel, campaign)
    spend_date, channel, campaign, impressions, clicks, spend, revision_id,
    timezone('UTC', revised_at) AS revised_at
FROM repaired_spend
ORDER BY revised_at DESC NULLS LAST, revision_id DESC, impressions, clicks, spend
