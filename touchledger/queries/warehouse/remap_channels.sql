WITH retyped AS (
    SELECT channel_key, channel_name, channel_type AS old_type,
           if(channel_name IN ('Audio Ads', 'Print Inserts'), 'Paid', channel_type) AS new_type
    FROM dim_channel
), retyped_days AS (
    SELECT * FROM marketing_performance JOIN retyped USING (channel_key)
)
SELECT c.*,
       (SELECT count(*) FROM retyped_days d
        WHERE d.channel_key = c.channel_key AND d.new_type != d.channel_type) AS changed_report_rows,
       (SELECT sum(spend) FROM retyped_days d WHERE d.new_type = c.new_type) AS type_total_spend,
       (SELECT sum(last_touch_revenue_usd) / nullif(sum(spend), 0) FROM retyped_days d
        WHERE d.new_type = c.new_type) AS type_roas_last_touch
FROM retyped c
