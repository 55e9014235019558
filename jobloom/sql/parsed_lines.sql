-- Every shard line with its status and the record on it.
SELECT
    file_name,
    line_no,
    CASE
        WHEN NOT regexp_matches(line_text, $non_space) THEN 'blank'
        WHEN json_type(j) = 'OBJECT'
            AND list_has_all(['VARCHAR', 'NULL'], json_type(j, [
                '/country', '/category', '/keyword', '/job_title', '/company_name', '/location',
                '/job_url', '/posted_date', '/description', '/salary/currency'
            ]))
            AND coalesce(json_type(j, '/salary'), 'NULL') IN ('OBJECT', 'NULL')
            AND list_has_all(
                ['BIGINT', 'UBIGINT', 'NULL'],
                json_type(j, ['/salary/min_amount', '/salary/max_amount'])
            )
            THEN 'good'
        ELSE 'bad'
    END AS line_status,
    j ->> 'country' AS country,
    j ->> 'category' AS category,
    j ->> 'keyword' AS keyword,
    j ->> 'job_title' AS job_title,
    j ->> 'company_name' AS company_name,
    j ->> 'location' AS location,
    try_cast(j ->> '/salary/min_amount' AS BIGINT) AS min_amount,
    try_cast(j ->> '/salary/max_amount' AS BIGINT) AS max_amount,
    j ->> '/salary/currency' AS currency,
    j ->> 'job_url' AS job_url,
    j ->> 'posted_date' AS posted_date,
    j ->> 'description' AS description
FROM (SELECT *, try_cast(line_text AS JSON) AS j FROM shard_lines)
