SELECT
    posting_key,
    count(*) OVER (PARTITION BY posting_key) AS records,
    count(DISTINCT job_url) OVER (PARTITION BY posting_key) AS urls,
    $record_columns
FROM (SELECT *, regexp_extract(job_url, '[^?#]*') AS posting_key FROM ($shard_union))
QUALIFY row_number() OVER (
    PARTITION BY posting_key ORDER BY source <> 'canonical', source, line_no, job_url
) = 1
