-- All metrics for every value of every way to slice the report.
SELECT
    slice.name AS slice_name, slice.label AS slice_label, slice.period AS slice_period,
    fsum(spend) AS total_spend,
    sum(impressions)::BIGINT AS total_impressions,
    sum(clicks)::BIGINT AS total_clicks,
    sum(sessions)::BIGINT AS total_sessions,
    sum(purchasing_sessions)::BIGINT AS total_purchasing_sessions,
    fsum(purchase_revenue_usd) AS total_purchase_revenue,
    fsum(COLUMNS('^(.*(touch|linear|based)_revenue)_usd$')) AS '\1',
    fsum(COLUMNS('^(.*(touch|linear|based))_revenue_usd$')) / nullif(total_spend, 0) AS 'roas_\1',
    total_spend / nullif(total_clicks, 0) AS cost_per_click,
    total_clicks / nullif(total_impressions, 0) AS click_through_rate,
    total_purchasing_sessions / nullif(total_sessions, 0) AS session_conversion_rate,
    total_spend / nullif(total_purchasing_sessions, 0) AS cost_per_purchase
FROM (
    SELECT *, unnest(
        [
            {name: d[1], label: d[2], period: NULL::DATE} FOR d IN [
                ['overall', NULL], ['channel_key', channel_key], ['channel_name', channel_name],
                ['channel_type', channel_type], ['month_name', month_name],
                ['day_of_week_name', day_of_week_name]
            ]
        ] || flatten([
            [
                {name: g, label: t, period: date_trunc(g, date_day)::DATE}
                FOR t IN [channel_type, 'All']
            ]
            FOR g IN ['day', 'week', 'month', 'quarter', 'year']
        ])
    ) AS slice
    FROM marketing_performance
)
GROUP BY 1, 2, 3
