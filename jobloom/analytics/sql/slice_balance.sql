WITH loads AS (
    SELECT unit_idx, count(job_url) AS n
    FROM ($unit_matrix)
    LEFT JOIN job_postings USING (country, category, keyword)
    WHERE scope = 'default'
    GROUP BY ALL
),
slices AS (
    SELECT n::INTEGER AS device_count, unnest(generate_series(1, n))::INTEGER AS device_no
    FROM generate_series(2, 16) AS counts(n)
),
totals AS (
    SELECT device_count, device_no, count(n) AS units, coalesce(sum(n), 0)::BIGINT AS postings
    FROM slices
    LEFT JOIN loads ON unit_idx % device_count + 1 = device_no
    GROUP BY ALL
)
SELECT *, postings / nullif(avg(postings) OVER (PARTITION BY device_count), 0) AS load_ratio
FROM totals
