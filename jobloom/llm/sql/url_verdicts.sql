-- The longest rule that fits each page's host and path.
WITH rules (host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
), judged AS (
    SELECT *, (
        SELECT arg_max({'rule': r.host || r.path, 'verdict': r.verdict}, length(r.host || r.path))
        FROM rules r
        WHERE ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
    ) AS best
    FROM addresses a
)
SELECT page_id, host, path, best.rule AS rule, coalesce(best.verdict, 'allow') AS verdict
FROM judged
