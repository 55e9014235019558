WITH records AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY job_url ORDER BY source <> 'canonical', source, line_no
        ) = 1 AS wins,
        coalesce(regexp_matches(description, $non_space), false) AS described,
        coalesce(regexp_matches(keyword, $non_space), false) AS tagged,
        min_amount IS NOT NULL AS paid
    FROM ($shard_union)
    WHERE job_url IS NOT NULL
)
SELECT
    job_url,
    count(*) AS records,
    count(DISTINCT ($record_columns)) AS variants,
    count(DISTINCT source) AS sources,
    max(source) FILTER (wins) AS winner_source,
    bool_or(described) AND bool_or(wins AND NOT described) AS loses_description,
    bool_or(tagged) AND bool_or(wins AND NOT tagged) AS loses_tags,
    bool_or(paid) AND bool_or(wins AND NOT paid) AS loses_salary
FROM records
GROUP BY job_url
HAVING variants > 1
