SELECT *
FROM ($shard_union)
QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY source <> 'canonical', source, line_no) = 1
