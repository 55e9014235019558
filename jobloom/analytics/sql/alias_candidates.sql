WITH phrases AS (
    SELECT *, list_distinct([phrase[i:i + 2] FOR i IN range(1, length(phrase) - 1)]) AS grams
    FROM ($role_phrases)
),
titles AS (
    SELECT
        title_key,
        count(*) AS postings,
        list_distinct([title_key[i:i + 2] FOR i IN range(1, length(title_key) - 1)]) AS grams
    FROM ($postings)
    ANTI JOIN phrases ON contains(' ' || title_key || ' ', ' ' || phrase || ' ')
    GROUP BY title_key
)
SELECT
    title_key,
    postings,
    category AS role_category,
    keyword AS role_name,
    len(list_intersect(titles.grams, phrases.grams))
        / len(list_distinct(titles.grams || phrases.grams)) AS similarity
FROM titles
JOIN phrases ON list_has_any(titles.grams, phrases.grams)
WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY title_key ORDER BY similarity DESC, job_idx) = 1
