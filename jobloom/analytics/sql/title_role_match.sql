SELECT
    job_url,
    role.category AS role_category,
    role.keyword AS role_name,
    coalesce(kind, 'none') AS matched_by,
    role.keyword = posting.keyword AS agrees
FROM ($postings) AS posting
LEFT JOIN ($role_phrases) AS role ON contains(' ' || title_key || ' ', ' ' || phrase || ' ')
QUALIFY row_number() OVER (
    PARTITION BY job_url ORDER BY len(split(phrase, ' ')) DESC, kind = 'alias', job_idx
) = 1
