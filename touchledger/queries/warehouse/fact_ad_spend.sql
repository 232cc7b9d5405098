SELECT
    (SELECT channel_key FROM dim_channel WHERE channel_name = channel) AS channel_key,
    * EXCLUDE (channel)
FROM channel_daily_spend
