SELECT
    source_table, defect, affected_rows, total_rows,
    affected_rows / nullif(total_rows, 0) AS defect_rate
FROM (
    UNPIVOT (
        SELECT
            'raw_web_events' AS source_table, count() AS total_rows,
            count() - count(user_pseudo_id) AS blank_user,
            count() - (SELECT count() FROM clean_events) AS repeated_event,
            count() FILTER (country <> raw_country) AS country_case,
            count() FILTER (currency <> raw_currency) AS currency_label,
            count() FILTER (event_timestamp < (
                SELECT min(event_timestamp) FROM flat_events WHERE discount_code NOTNULL
            )) AS before_discount_codes
        FROM flat_events
        UNION ALL BY NAME
        SELECT
            'raw_ad_spend' AS source_table, count() AS total_rows,
            count() - (SELECT count() FROM clean_ad_spend) AS repeated_spend,
            count() - count(raw_spend) AS missing_spend,
            count(raw_spend) - count(spend) AS negative_spend,
            count() FILTER (channel <> raw_channel) AS channel_case
        FROM repaired_spend
        WHERE revision_id IS NULL
    )
    ON COLUMNS(* EXCLUDE (source_table, total_rows)) INTO NAME defect VALUE affected_rows
)
