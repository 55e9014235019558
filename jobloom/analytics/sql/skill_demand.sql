SELECT
    country,
    category,
    skill,
    count(*) AS postings,
    count(*) / max(in_market) AS share,
    row_number() OVER (PARTITION BY country, category ORDER BY count(*) DESC, skill)::INTEGER
        AS skill_rank
FROM (
    SELECT *, count(*) OVER (PARTITION BY country, category) AS in_market
    FROM ($postings)
    WHERE described
)
JOIN ($skill_mentions) USING (job_url)
GROUP BY country, category, skill
