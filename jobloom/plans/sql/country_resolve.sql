WITH named AS ($requested_countries),
entries AS (
    SELECT * FROM named WHERE run_id NOT IN (SELECT run_id FROM named WHERE country IS NULL)
    UNION ALL
    SELECT run_id, CASE WHEN full_countries THEN 0 ELSE default_pos END, country
    FROM run_requests
    JOIN countries ON full_countries OR default_pos IS NOT NULL
    WHERE coalesce(countries_spec, '') = ''
)
SELECT
    run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY place, country) - 1)::INTEGER AS country_pos,
    country
FROM entries
