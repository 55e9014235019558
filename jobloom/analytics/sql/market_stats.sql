SELECT
    country,
    category,
    CASE WHEN priced THEN currency END AS currency,
    count(*) AS postings,
    count(DISTINCT named_company) AS companies,
    max(coverage) AS salary_coverage,
    min(min_amount) FILTER (priced) AS min_pay,
    median(midpoint) FILTER (priced) AS median_pay,
    max(max_amount) FILTER (priced) AS max_pay
FROM (
    SELECT *, avg(priced::INTEGER) OVER (PARTITION BY country, category) AS coverage
    FROM ($postings)
)
GROUP BY ALL
