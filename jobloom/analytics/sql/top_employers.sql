WITH employers AS (
    SELECT country, category, company_key AS employer, count(DISTINCT posting_key) AS postings
    FROM ($postings)
    WHERE country IS NOT NULL AND category IS NOT NULL AND company_key IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT *, postings / sum(postings) OVER (PARTITION BY country, category) AS share
    FROM employers
)
SELECT
    country,
    category,
    row_number() OVER (market ORDER BY postings DESC, employer)::INTEGER AS employer_rank,
    employer,
    postings,
    share,
    sum(share * share) OVER market AS market_concentration
FROM shares
WINDOW market AS (PARTITION BY country, category)
QUALIFY employer_rank <= 10
