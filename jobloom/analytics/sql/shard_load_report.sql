WITH kept AS MATERIALIZED ($global_dedup)
SELECT
    file_name,
    CASE WHEN bool_or(line_status = 'bad') THEN 'skipped' ELSE 'loaded' END AS status,
    count(*) AS total_lines,
    count(*) FILTER (line_status = 'blank') AS blank_lines,
    count(*) FILTER (line_status = 'bad') AS bad_lines,
    min(line_no) FILTER (line_status = 'bad') AS first_bad_line,
    CASE WHEN bad_lines = 0 THEN total_lines - blank_lines ELSE 0 END AS rows_loaded,
    (SELECT count(*) FROM kept WHERE source = file_name) AS rows_kept,
    count(DISTINCT job_url) FILTER (
        line_status = 'good' AND job_url NOT IN (SELECT job_url FROM kept WHERE job_url IS NOT NULL)
    ) AS urls_lost
FROM ($parsed_lines)
GROUP BY file_name
