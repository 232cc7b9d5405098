-- The credit of each model for touch p of n, for every journey length up to the longest.
SELECT
    n, p, (p = 1)::DOUBLE AS first_touch, (p = n)::DOUBLE AS last_touch, 1 / n AS linear,
    IF(n < 3, 1 / n, IF(p BETWEEN 2 AND n - 1, 0.2::DOUBLE / (n - 2), 0.4)) AS position_based
FROM (SELECT n, unnest(generate_series(1, n)) AS p FROM (SELECT DISTINCT n FROM journey_pairs))
