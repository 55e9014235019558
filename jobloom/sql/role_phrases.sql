-- The words of every job name and alias.
SELECT *, lower(trim(regexp_replace(spelling, $word_gap, ' ', 'g'))) AS phrase
FROM (
    SELECT *, keyword AS spelling, 'name' AS kind FROM ($catalogue_jobs)
    UNION ALL
    SELECT *, unnest(aliases), 'alias' FROM ($catalogue_jobs)
)
WHERE phrase <> ''
