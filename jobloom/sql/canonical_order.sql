-- The order of the canonical dataset.
country NULLS FIRST, category NULLS FIRST, keyword NULLS FIRST,
job_title NULLS FIRST, job_url NULLS FIRST
