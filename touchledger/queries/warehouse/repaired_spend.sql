-- Every vendor row and revision, repaired, next to its raw values.
SELECT
    strptime(event_date::VARCHAR, '%Y%m%d')::DATE AS spend_date,
    list_aggregate(
        [upper(word[1]) || lower(word[2:]) FOR word IN string_split(r.channel, ' ')],
        'string_agg', ' '
    ) AS channel,
    campaign, impressions, clicks,
    IF(r.spend >= 0, r.spend, NULL) AS spend,
    revision_id, revised_at, event_date, r.channel AS raw_channel, r.spend AS raw_spend
FROM (FROM raw_ad_spend UNION ALL BY NAME FROM ad_spend_revisions) r
