-- The non-blank pieces of each run's country selection, with the country that each names.
SELECT
    run_id,
    place,
    (SELECT min(country) FROM countries WHERE lower(country) = piece) AS country
FROM (
    SELECT
        run_id,
        lower(regexp_replace(unnest(split(countries_spec, ',')), $outer_space, '', 'g')) AS piece,
        generate_subscripts(split(countries_spec, ','), 1) AS place
    FROM run_requests
)
WHERE piece <> ''
