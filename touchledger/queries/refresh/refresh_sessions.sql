SELECT
    s.*,
    CASE WHEN early_rows IS NULL THEN 'inserted' WHEN all_rows > early_rows THEN 'refreshed'
         ELSE 'kept' END AS change_type
FROM rebuilt_session_rollup s
JOIN (
    SELECT user_pseudo_id, ga_session_id, count() AS all_rows FROM rebuilt_flat_events GROUP BY ALL
) USING (user_pseudo_id, ga_session_id)
LEFT JOIN (
    SELECT user_pseudo_id, ga_session_id, count() AS early_rows FROM flat_events GROUP BY ALL
) USING (user_pseudo_id, ga_session_id)
