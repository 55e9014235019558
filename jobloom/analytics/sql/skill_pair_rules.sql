WITH mentions AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY skill) AS holders,
        count(DISTINCT job_url) OVER () AS baskets
    FROM ($skill_mentions)
)
SELECT
    a.skill AS antecedent,
    b.skill AS consequent,
    count(*) AS postings,
    count(*) / max(a.baskets) AS support,
    count(*) / max(a.holders) AS confidence,
    confidence / max(b.holders / b.baskets) AS lift
FROM mentions AS a
JOIN mentions AS b ON a.job_url = b.job_url AND a.skill <> b.skill
GROUP BY a.skill, b.skill
HAVING postings >= 3 AND confidence >= 0.25
