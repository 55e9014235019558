-- The words of every distinct lexicon term.
SELECT DISTINCT term, kind, lower(trim(regexp_replace(term, $word_gap, ' ', 'g'))) AS phrase
FROM term_lexicon
WHERE phrase <> ''
