SELECT
    country,
    month_start,
    tier,
    count(*) AS postings,
    count(*) FILTER (is_hype) AS hype_postings,
    avg(is_hype::INTEGER) AS hype_share,
    first(title_key ORDER BY uses DESC, title_key) FILTER (is_hype) AS top_hype_title
FROM (
    SELECT
        *,
        date_trunc('month', posted_on)::DATE AS month_start,
        count(*) OVER (PARTITION BY country, month_start, title_key) AS uses
    FROM ($title_classify)
    JOIN ($postings) USING (job_url, title_key)
    JOIN countries USING (country)
    WHERE posted_on IS NOT NULL
)
GROUP BY ALL
