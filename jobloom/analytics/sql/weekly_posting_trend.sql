WITH dated AS (
    SELECT country, category, date_trunc('week', posted_on)::DATE AS week_start, job_url
    FROM ($postings)
    WHERE country IS NOT NULL AND category IS NOT NULL AND posted_on IS NOT NULL
),
calendar AS (
    SELECT
        country,
        category,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM dated
    GROUP BY country, category
),
weeks AS (
    SELECT country, category, week_start, count(job_url) AS postings
    FROM calendar
    LEFT JOIN dated USING (country, category, week_start)
    GROUP BY ALL
)
SELECT
    *,
    avg(postings) OVER (series ROWS 3 PRECEDING) AS moving_average,
    postings / nullif(lag(postings) OVER series, 0) AS growth_ratio
FROM weeks
WINDOW series AS (PARTITION BY country, category ORDER BY week_start)
