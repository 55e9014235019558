SELECT
    run_id,
    device_id,
    count(*) FILTER (owned) AS units_owned,
    count(unit_idx) AS units_total
FROM ($run_request_check)
LEFT JOIN ($run_units) USING (run_id, device_id)
WHERE status = 'ok'
GROUP BY ALL
