SELECT
    place.country, hour(timezone(time_zone, timezone('UTC', session_start_ts))) AS local_hour,
    count() AS sessions, count() FILTER (has_purchase) AS purchasing_sessions,
    fsum(purchase_revenue_usd) AS purchase_revenue_usd
FROM session_rollup
LEFT JOIN (
    SELECT DISTINCT ON (user_pseudo_id, ga_session_id) user_pseudo_id, ga_session_id, country, city
    FROM clean_events
    WHERE country NOTNULL AND city NOTNULL
    ORDER BY event_timestamp, country, city
) place USING (user_pseudo_id, ga_session_id)
LEFT JOIN geo_timezones z ON z.country = place.country AND z.city = place.city
GROUP BY 1, 2
