WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS postings
    FROM (
        SELECT DISTINCT keyword, regexp_extract(job_url, '[^?#]*') AS posting_key
        FROM ($all_records)
        WHERE keyword IS NOT NULL AND job_url IS NOT NULL
    )
)
SELECT
    a.keyword AS keyword_a,
    b.keyword AS keyword_b,
    a.postings AS postings_a,
    b.postings AS postings_b,
    count(*) AS shared,
    count(*) / (a.postings + b.postings - count(*)) AS jaccard
FROM found AS a
JOIN found AS b ON a.posting_key = b.posting_key AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.postings, b.postings
