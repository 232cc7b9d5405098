SELECT
    COLUMNS('_key$'),
    (SELECT channel_key FROM dim_channel WHERE channel_name = channel) AS channel_key,
    touch_date, attribution_model, touch_position, touch_count, credit, attributed_revenue_usd
FROM attribution_credit
