SELECT
    sort_rank,
    nullif(COLUMNS(['country', 'category', 'keyword', 'job_title', 'company_name', 'location']), ''),
    min_amount,
    max_amount,
    currency,
    nullif(COLUMNS(['job_url', 'posted_date', 'description']), '')
FROM (
    SELECT row_number() OVER (ORDER BY $canonical_order) AS sort_rank, $record_columns
    FROM ($postings)
)
