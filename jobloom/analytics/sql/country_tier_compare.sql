WITH tiers AS (
    SELECT lower(country) AS folded_country, first(tier ORDER BY country) AS tier
    FROM countries
    GROUP BY ALL
),
kept AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY tier) AS in_tier,
        count(*) OVER (PARTITION BY category) / count(*) OVER () AS overall_share
    FROM ($postings)
    JOIN tiers USING (folded_country)
    WHERE tier IS NOT NULL
)
SELECT
    tier,
    category,
    count(*) AS postings,
    count(DISTINCT named_company) AS companies,
    count(*) / max(in_tier) AS share,
    count(*) / max(in_tier) / max(overall_share) AS concentration,
    avg(priced::INTEGER) AS priced_share
FROM kept
GROUP BY ALL
