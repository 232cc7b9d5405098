FROM rebuilt_clean_events
