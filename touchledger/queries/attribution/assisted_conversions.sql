SELECT
    assist_channel, closing_channel, count() AS conversions,
    sum(assists)::BIGINT AS assist_touches, fsum(purchase_revenue_usd) AS assisted_revenue_usd
FROM (
    SELECT *, count() AS assists
    FROM (
        SELECT
            session_key, purchase_revenue_usd, journey[-1].channel AS closing_channel,
            unnest([t.channel FOR t IN array_pop_back(journey)]) AS assist_channel
        FROM journey_lists
    )
    GROUP BY ALL
)
GROUP BY ALL
