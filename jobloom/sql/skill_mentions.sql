-- Each posting with each skill that its description asks for.
WITH texts AS MATERIALIZED (
    SELECT job_url, ' ' || lower(regexp_replace(description, $word_gap, ' ', 'g')) || ' ' AS words
    FROM job_postings
)
SELECT job_url, term AS skill
FROM texts
JOIN ($lexicon_phrases) ON kind = 'skill' AND contains(words, ' ' || phrase || ' ')
