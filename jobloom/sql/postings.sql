-- The postings with a flat salary and the values that reports derive from their fields.
SELECT
    * EXCLUDE (salary),
    salary.min_amount AS min_amount,
    salary.max_amount AS max_amount,
    salary.currency AS currency,
    min_amount IS NOT NULL AND max_amount IS NOT NULL AND currency IS NOT NULL AS priced,
    (min_amount::HUGEINT + max_amount)::DOUBLE / 2 AS midpoint,
    regexp_extract(job_url, '[^?#]*') AS posting_key,
    nullif(lower(trim(regexp_replace(job_title, $word_gap, ' ', 'g'))), '') AS title_key,
    nullif(lower(trim(regexp_replace(company_name, $word_gap, ' ', 'g'))), '') AS company_key,
    CASE WHEN regexp_matches(company_name, $non_space) THEN company_name END AS named_company,
    coalesce(regexp_matches(description, $non_space), false) AS described,
    nullif(lower(regexp_replace(country, $outer_space, '', 'g')), '') AS folded_country,
    CASE WHEN regexp_full_match(posted_date, '\d{4}-\d\d-\d\d') AND posted_date >= '0001'
        THEN try_cast(posted_date AS DATE) END AS posted_on
FROM job_postings
