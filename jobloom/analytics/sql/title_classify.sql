WITH titled AS (SELECT job_url, title_key FROM ($postings) WHERE title_key IS NOT NULL),
phrases AS (
    SELECT phrase, kind, false AS is_role FROM ($lexicon_phrases)
    UNION
    SELECT phrase, NULL, true FROM ($role_phrases) WHERE category <> 'Hype Titles'
),
titles AS (
    SELECT
        title_key,
        count(*) FILTER (kind = 'buzzword') >= 3 AS buzzy,
        count(*) FILTER (is_role) = 0 AS vague,
        max(n) < 5 AS rare,
        count(*) FILTER (kind = 'hero') > 0 AS heroic,
        count(*) FILTER (kind = 'catch_all') > 0 AS catch_all,
        buzzy::INT + vague::INT + rare::INT + heroic::INT + catch_all::INT AS rules_met,
        count(*) FILTER (kind = 'joke') > 0 AS is_joke
    FROM (SELECT title_key, count(*) AS n FROM titled GROUP BY ALL)
    LEFT JOIN phrases ON contains(' ' || title_key || ' ', ' ' || phrase || ' ')
    GROUP BY title_key
)
SELECT *, rules_met >= 2 AND NOT (is_joke AND rare) AS is_hype
FROM titled
JOIN titles USING (title_key)
