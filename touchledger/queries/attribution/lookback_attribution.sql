SELECT
    lookback_days, channel, count() AS touches,
    fsum(revenue * (place = 1)::INT) AS first_touch_revenue_usd,
    fsum(revenue * (place = kept)::INT) AS last_touch_revenue_usd,
    fsum(revenue / kept) AS linear_revenue_usd,
    fsum(revenue * IF(kept < 3, 1 / kept, IF(place BETWEEN 2 AND kept - 1, 0.2 / (kept - 2), 0.4)))
        AS position_based_revenue_usd
FROM (
    SELECT
        lookback_days, touch.channel AS channel, purchase_revenue_usd AS revenue,
        count() OVER (PARTITION BY session_key, lookback_days) AS kept, kept - (n - p) AS place
    FROM journey_pairs, unnest([1, 7, 30]::BIGINT[]) windows (lookback_days)
    WHERE touch.session_start_ts >= session_start_ts - to_hours(24 * lookback_days)
)
GROUP BY ALL
