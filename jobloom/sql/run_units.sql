-- The unit matrix of every valid run, saying which units the run owns.
SELECT
    run_id,
    job_idx * (max(country_pos) OVER (PARTITION BY run_id) + 1) + country_pos AS unit_idx,
    checked.device_id,
    concat_ws('|', country, category, keyword) AS unit_id,
    override_checkpoint,
    CASE
        WHEN device_no IS NOT NULL THEN unit_idx % device_count = device_no - 1
        WHEN categories_spec <> '' THEN category <> '' AND lower(category) IN list_transform(
            split(categories_spec, ','), lambda c: lower(regexp_replace(c, $outer_space, '', 'g'))
        )
        ELSE true
    END AS owned
FROM run_requests
JOIN ($run_request_check) AS checked USING (run_id)
JOIN ($country_resolve) USING (run_id)
JOIN ($catalogue_jobs) ON status = 'ok'
