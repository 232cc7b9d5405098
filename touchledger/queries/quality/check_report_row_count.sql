SELECT
    channel_count, day_count, channel_count * day_count AS expected_rows, actual_rows,
    expected_rows = actual_rows AS passed
FROM (SELECT count() AS channel_count FROM dim_channel),
    (SELECT count() AS day_count FROM dim_date),
    (SELECT count() AS actual_rows FROM marketing_performance)
