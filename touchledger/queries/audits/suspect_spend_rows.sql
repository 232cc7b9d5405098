SELECT
    event_date, raw_channel AS channel, campaign, clicks, raw_spend AS spend,
    raw_spend IS NULL AS missing_spend, raw_spend NOTNULL AND r.spend IS NULL AS negative_spend,
    raw_channel IS NULL AS missing_channel,
    raw_channel NOTNULL AND r.channel NOT IN spend_channels AS unknown_channel
FROM repaired_spend r JOIN accepted_lists ON true
WHERE revision_id IS NULL AND (r.spend IS NULL OR missing_channel OR unknown_channel)
