SELECT
    slice_name AS grain, slice_period AS metric_time, slice_label AS channel_type,
    * EXCLUDE (slice_name, slice_label, slice_period)
FROM metric_cube
WHERE slice_period NOTNULL
