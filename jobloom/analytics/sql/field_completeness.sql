WITH flaws AS (
    SELECT
        country,
        field,
        CASE
            WHEN value IS NULL THEN 'null'
            WHEN NOT regexp_matches(value, $non_space) THEN 'blank'
            WHEN field = 'posted_date' AND posted_on IS NULL THEN 'malformed'
        END AS flaw
    FROM ($postings) UNPIVOT INCLUDE NULLS (
        value FOR field IN (
            category, keyword, job_title, company_name, location, posted_date, description
        )
    )
    UNION ALL
    SELECT
        country,
        'salary',
        CASE
            WHEN min_amount IS NULL AND max_amount IS NULL AND currency IS NULL THEN 'null'
            WHEN NOT priced OR min_amount > max_amount THEN 'malformed'
        END
    FROM ($postings)
)
SELECT
    country,
    field,
    count(*) AS postings,
    count(*) FILTER (flaw = 'null') AS null_rows,
    count(*) FILTER (flaw = 'blank') AS blank_rows,
    count(*) FILTER (flaw = 'malformed') AS malformed_rows,
    avg((flaw IS NULL)::INTEGER) AS usable_share
FROM flaws
GROUP BY ALL
