SELECT
    format('{}|{}|{}', session_key, model, touch.session_key) AS credit_key,
    session_key AS conversion_session_key, touch.session_key AS touch_session_key, user_pseudo_id,
    touch.session_date AS touch_date, touch.channel AS channel, p AS touch_position,
    n AS touch_count, model AS attribution_model, credit,
    credit * purchase_revenue_usd AS attributed_revenue_usd
FROM journey_pairs
JOIN (
    FROM credit_scale
    UNPIVOT (credit FOR model IN (first_touch, last_touch, linear, position_based))
) USING (n, p)
WHERE credit <> 0
