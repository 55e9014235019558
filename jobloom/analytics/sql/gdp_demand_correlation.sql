WITH points AS (
    SELECT category, country, ln(max(gdp_billions)) AS x, ln(count(*)) AS y, count(*) AS n
    FROM job_postings
    JOIN countries USING (country)
    WHERE isfinite(gdp_billions) AND gdp_billions > 0
    GROUP BY ALL
),
fits AS (
    SELECT category, corr(y, x) AS correlation, regr_slope(y, x) AS elasticity
    FROM points
    GROUP BY category
    HAVING count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
)
SELECT
    category,
    count(n) AS countries,
    coalesce(sum(n), 0)::BIGINT AS postings,
    correlation,
    elasticity
FROM (SELECT DISTINCT category FROM job_postings WHERE category IS NOT NULL)
LEFT JOIN points USING (category)
LEFT JOIN fits USING (category)
GROUP BY ALL
