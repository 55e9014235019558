WITH places AS (
    SELECT
        country,
        regexp_replace(location, $outer_space, '', 'g') AS stripped,
        regexp_extract(stripped, '\((On-site|Remote|Hybrid)\)\z') AS suffix,
        split_part(left(stripped, length(stripped) - length(suffix)), ',', 1) AS first_part,
        nullif(nullif(lower(regexp_replace(first_part, $outer_space, '', 'g')), ''), folded_country)
            AS town
    FROM ($postings)
    WHERE country IS NOT NULL AND regexp_matches(location, $non_space)
)
SELECT
    country,
    town,
    count(*) AS postings,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS share,
    avg((suffix = '(Remote)')::INTEGER) AS remote_share,
    avg((suffix = '(Hybrid)')::INTEGER) AS hybrid_share,
    CASE WHEN town IS NOT NULL THEN
        row_number() OVER (PARTITION BY country, town IS NULL ORDER BY count(*) DESC, town)
    END::INTEGER AS town_rank
FROM places
GROUP BY country, town
