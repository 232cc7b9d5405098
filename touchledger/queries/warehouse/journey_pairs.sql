-- One row per conversion and touch; the touch is number p of n.
SELECT
    * EXCLUDE (journey), unnest(journey) AS touch,
    generate_subscripts(journey, 1)::BIGINT AS p, len(journey) AS n
FROM journey_lists
