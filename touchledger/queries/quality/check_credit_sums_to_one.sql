FROM (
    SELECT scope, conversion_session_key, attribution_model, fsum(credit) AS total_credit
    FROM attribution_credit, unnest(['all', 'reported']) scopes (scope)
    WHERE scope = 'all' OR channel NOTNULL
    GROUP BY ALL
)
WHERE abs(1 - total_credit) > 0.0001
