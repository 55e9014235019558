-- The named jobs of the taxonomy, numbered in file order.
SELECT
    row_number() OVER (ORDER BY category_pos, place) - 1 AS job_idx,
    name AS category,
    job.name AS keyword,
    coalesce(list_filter(job.alternative_names, lambda alias: alias IS NOT NULL), []) AS aliases
FROM (SELECT *, unnest(jobs) AS job, generate_subscripts(jobs, 1) AS place FROM taxonomy)
WHERE job.name IS NOT NULL
