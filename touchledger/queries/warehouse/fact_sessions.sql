SELECT
    session_key, (SELECT channel_key FROM dim_channel WHERE channel_name = channel) AS channel_key,
    session_date, user_pseudo_id, COLUMNS('_ts$'),
    date_sub('second', session_start_ts, session_end_ts) AS session_duration_seconds,
    COLUMNS('_number$|_source$|_category$|^country$|_count$|_msec$|_usd$'), has_purchase
FROM session_rollup
