-- What a full rebuild reads once the late events have come.
FROM raw_web_events UNION ALL BY NAME FROM late_web_events
