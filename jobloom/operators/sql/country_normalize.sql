SELECT
    job_url,
    country AS country_raw,
    matched AS country,
    CASE
        WHEN folded_country IS NULL THEN 'missing'
        WHEN matched IS NULL THEN 'unknown'
        WHEN matched = country_raw THEN 'exact'
        ELSE 'respelled'
    END AS status
FROM ($postings)
LEFT JOIN (
    SELECT lower(country) AS folded_country, min(country) AS matched FROM countries GROUP BY ALL
) USING (folded_country)
