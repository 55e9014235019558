-- Repeated lines and word n-grams of every document, compared as text instead of as hashes.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT doc, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs
), following AS (
    SELECT doc, place,
           list(word) OVER (PARTITION BY doc ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
), grams AS (
    SELECT doc, n, place, array_to_string(ahead[1:n], ' ') AS gram
    FROM (SELECT *, unnest(range(5, len(ahead) + 1)) AS n FROM following)
), repeats AS (
    SELECT doc, n, place, place > min(place) OVER same AS is_later
    FROM grams
    WINDOW same AS (PARTITION BY doc, n, gram)
    QUALIFY count(*) OVER same > 1
), covered AS (
    SELECT doc, n, place, bool_or(is_later) AS is_later
    FROM (SELECT doc, n, is_later, unnest(range(place, place + n)) AS place FROM repeats)
    GROUP BY ALL
), gram_counts AS (
    SELECT doc, count(*) FILTER (n = 8) AS n_repeat_words,
           sum(length(word)) FILTER (is_later AND n = 5) AS chars5,
           sum(length(word)) FILTER (is_later AND n = 6) AS chars6,
           sum(length(word)) FILTER (is_later AND n = 7) AS chars7,
           sum(length(word)) FILTER (is_later AND n = 8) AS chars8,
           sum(length(word)) FILTER (is_later AND n = 9) AS chars9,
           sum(length(word)) FILTER (is_later AND n = 10) AS chars10
    FROM covered JOIN words USING (doc, place)
    GROUP BY doc
), lines AS (
    SELECT doc, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars,
           count(*) - 1 AS repeats
    FROM (SELECT doc, unnest(string_split(text, chr(10))) AS line FROM docs)
    GROUP BY doc, line
), line_counts AS (
    SELECT doc, sum(repeats) AS n_dup_lines, sum(repeats * chars) AS dup_line_chars
    FROM lines WHERE chars > 0 GROUP BY doc
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0)::BIGINT AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(dup_line_chars, 0)::BIGINT AS dup_line_chars,
           coalesce(chars5, 0)::BIGINT AS dup_5gram_chars,
           coalesce(chars6, 0)::BIGINT AS dup_6gram_chars,
           coalesce(chars7, 0)::BIGINT AS dup_7gram_chars,
           coalesce(chars8, 0)::BIGINT AS dup_8gram_chars,
           coalesce(chars9, 0)::BIGINT AS dup_9gram_chars,
           coalesce(chars10, 0)::BIGINT AS dup_10gram_chars
    FROM docs LEFT JOIN gram_counts USING (doc) LEFT JOIN line_counts USING (doc)
)
SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 100 * dup_line_chars <= 20 * word_chars
           AND 100 * dup_5gram_chars <= 15 * word_chars AND 100 * dup_6gram_chars <= 14 * word_chars
           AND 100 * dup_7gram_chars <= 13 * word_chars AND 100 * dup_8gram_chars <= 12 * word_chars
           AND 100 * dup_9gram_chars <= 11 * word_chars
           AND 100 * dup_10gram_chars <= 10 * word_chars AS kept
FROM measured
