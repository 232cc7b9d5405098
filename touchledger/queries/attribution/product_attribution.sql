SELECT
    item_id, c.channel, attribution_model, fsum(credit) AS attributed_units,
    fsum(credit * ifnull(price, 0)) AS attributed_list_value_usd
FROM fact_purchase_items
JOIN attribution_credit c ON conversion_session_key = session_key
GROUP BY ALL
