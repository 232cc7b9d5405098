SELECT slice_label AS channel_name, total_spend, roas_last_touch
FROM metric_cube
WHERE slice_name = 'channel_name'
