SELECT
    source_version, fact_rows, source_rows, fact_spend, source_spend,
    fact_rows = source_rows AND abs(fact_spend - source_spend) <= 0.001 AS passed
FROM (SELECT count(), ifnull(fsum(spend), 0) FROM fact_ad_spend) f (fact_rows, fact_spend), (
    SELECT 'current', count(), ifnull(fsum(spend), 0) FROM channel_daily_spend
    UNION ALL
    SELECT 'revised', count(DISTINCT (spend_date, channel)), ifnull(fsum(spend), 0)
    FROM upsert_spend_revisions
) s (source_version, source_rows, source_spend)
