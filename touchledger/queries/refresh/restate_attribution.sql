SELECT
    credit_key,
    CASE WHEN o.credit IS NULL THEN 'inserted' WHEN n.credit IS NULL THEN 'deleted'
         ELSE 'updated' END AS change_type,
    o.channel AS old_channel, n.channel AS new_channel,
    o.credit AS old_credit, n.credit AS new_credit,
    o.attributed_revenue_usd AS old_revenue_usd, n.attributed_revenue_usd AS new_revenue_usd
FROM attribution_credit o FULL JOIN rebuilt_attribution_credit n USING (credit_key)
WHERE (o.touch_date, o.channel, o.touch_position, o.touch_count)
        IS DISTINCT FROM (n.touch_date, n.channel, n.touch_position, n.touch_count)
    OR abs(old_revenue_usd - new_revenue_usd) > 1e-9
