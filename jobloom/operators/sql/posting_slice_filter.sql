SELECT
    job_url,
    country,
    category,
    keyword,
    job_title,
    lower(country) IN ('germany', 'canada', 'united')
        AND lower(category) IN ('application building', 'analytics') AS whole_match
FROM job_postings
WHERE regexp_matches(lower(country), 'germany|canada|united')
    AND regexp_matches(lower(category), 'application building|analytics')
