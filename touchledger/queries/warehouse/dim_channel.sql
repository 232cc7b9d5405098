SELECT
    coalesce(md5(channel), 'f14cc5cdce0420f4a5a6b6d9d7b85f39') AS channel_key,
    channel AS channel_name,
    coalesce(
        MAP {
            'Direct': 'Unpaid', 'Organic Search': 'Unpaid', 'Paid Search': 'Paid',
            'Referral': 'Unpaid', 'Social': 'Paid', 'Email': 'Unpaid'
        }[channel],
        'Unmapped'
    ) AS channel_type,
    count(channel) FILTER (session_date NOTNULL) > 0 AS has_sessions,
    count(channel) FILTER (spend_date NOTNULL) > 0 AS has_ad_spend
FROM (FROM channel_daily_sessions UNION ALL BY NAME FROM channel_daily_spend)
GROUP BY channel
