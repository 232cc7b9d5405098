SELECT any_value(COLUMNS(* EXCLUDE (slice_name, slice_label, slice_period)))
FROM metric_cube
WHERE slice_name = 'overall'
