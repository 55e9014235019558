WITH dated AS (
    SELECT title_key, posted_on > max(posted_on) OVER () - 28 AS recent
    FROM ($postings)
    WHERE title_key IS NOT NULL AND posted_on IS NOT NULL
),
counts AS (
    SELECT
        word,
        count(*) FILTER (recent) AS recent_postings,
        count(*) FILTER (NOT recent) AS earlier_postings
    FROM (SELECT recent, unnest(list_distinct(split(title_key, ' '))) AS word FROM dated)
    GROUP BY word
    HAVING recent_postings >= 3
)
SELECT
    *,
    (recent_postings + 1) / (earlier_postings + 1)
        * (SELECT (count(*) FILTER (NOT recent) + 1) / (count(*) FILTER (recent) + 1) FROM dated)
        AS lift,
    row_number() OVER (ORDER BY (recent_postings + 1) / (earlier_postings + 1) DESC, word)
        AS lift_rank,
    word IN (SELECT unnest(split(phrase, ' ')) FROM ($lexicon_phrases)) AS in_lexicon
FROM counts
