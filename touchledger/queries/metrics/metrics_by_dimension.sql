SELECT * EXCLUDE (slice_period)
    RENAME (slice_name AS dimension_name, slice_label AS dimension_value)
FROM metric_cube
WHERE slice_name <> 'overall' AND slice_period IS NULL
