WITH paid AS (
    SELECT job_url, country, category, currency, midpoint
    FROM ($postings)
    WHERE priced AND described AND min_amount >= 10000 AND max_amount >= min_amount
),
mentions AS (SELECT *, true AS asks FROM ($skill_mentions)),
market_skills AS (
    SELECT DISTINCT country, category, currency, skill FROM paid JOIN mentions USING (job_url)
)
SELECT
    country,
    category,
    currency,
    skill,
    count(asks) AS postings_with,
    count(*) - count(asks) AS postings_without,
    median(midpoint) FILTER (asks) AS median_with,
    median(midpoint) FILTER (asks IS NULL) AS median_without,
    median_with / median_without AS pay_ratio
FROM market_skills
JOIN paid USING (country, category, currency)
LEFT JOIN mentions USING (job_url, skill)
GROUP BY country, category, currency, skill
HAVING postings_with >= 3 AND postings_without >= 3
