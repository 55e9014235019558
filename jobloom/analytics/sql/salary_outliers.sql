SELECT *, CASE WHEN midpoint < q1 THEN 'low' ELSE 'high' END AS side
FROM (
    SELECT
        job_url, country, category, currency, midpoint,
        quantile_cont(midpoint, 0.25) OVER market AS q1,
        quantile_cont(midpoint, 0.75) OVER market AS q3
    FROM ($postings)
    WHERE priced
    WINDOW market AS (PARTITION BY country, category, currency)
    QUALIFY count(*) OVER market >= 8
)
WHERE greatest(q1 - midpoint, midpoint - q3) > 1.5 * (q3 - q1)
