WITH units AS (
    SELECT DISTINCT unit_id, country, category, keyword
    FROM ($unit_matrix)
    WHERE len(split(unit_id, '|')) = 3
),
held AS (SELECT country, category, keyword, count(*) AS n FROM job_postings GROUP BY ALL)
SELECT
    unit_id,
    count(DISTINCT capture_id) AS captures,
    count(DISTINCT capture_id) FILTER (html IS NULL) AS failed_captures,
    count(DISTINCT device_id) AS devices,
    max(captured_at) AS last_captured_at,
    coalesce(max(n), 0) AS postings,
    CASE
        WHEN captures = 0 THEN 'never'
        WHEN captures = failed_captures THEN 'failing'
        ELSE 'captured'
    END AS status
FROM units
LEFT JOIN held USING (country, category, keyword)
LEFT JOIN search_pages USING (unit_id)
GROUP BY unit_id
