WITH scopes AS (
    SELECT 'default' AS scope, country, default_pos FROM countries WHERE default_pos IS NOT NULL
    UNION ALL
    SELECT 'full', country, 0 FROM countries
)
SELECT
    scope,
    row_number() OVER (PARTITION BY scope ORDER BY job_idx, default_pos, country) - 1 AS unit_idx,
    concat_ws('|', country, category, keyword) AS unit_id,
    country,
    category,
    keyword,
    (unit_idx % 4 + 1)::INTEGER AS device_no
FROM ($catalogue_jobs), scopes
