SELECT DISTINCT ON (session_key)
    session_key AS conversion_session_key, touch.session_key AS touch_session_key,
    touch.session_date AS touch_date, touch.channel AS channel, p AS touch_position,
    n AS touch_count, ifnull(touch.channel, 'Direct') = 'Direct' AS is_fallback,
    purchase_revenue_usd AS attributed_revenue_usd
FROM journey_pairs
ORDER BY is_fallback, p DESC
