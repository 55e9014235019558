SELECT
    row_number() OVER (ORDER BY $canonical_order) AS sort_rank,
    country, category, keyword, job_title, job_url
FROM job_postings
