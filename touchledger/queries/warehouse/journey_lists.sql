-- Each conversion with the list of its touches, in order.
SELECT c.*, [t FOR t IN h.history IF t.session_start_ts <= c.session_start_ts] AS journey
FROM session_rollup c
JOIN (
    SELECT user_pseudo_id, list(s ORDER BY session_start_ts, session_key) AS history
    FROM session_rollup s
    GROUP BY ALL
) h USING (user_pseudo_id)
WHERE c.has_purchase
