SELECT *, regexp_replace(device_id, '[^\p{L}\p{N}_-]', '_', 'g') AS shard_id
FROM (
    SELECT
        run_id,
        CASE
            WHEN (device_no IS NULL) <> (device_count IS NULL) THEN 'unpaired'
            WHEN device_no IS NOT NULL AND countries_spec <> '' THEN 'conflict'
            WHEN run_id IN (SELECT run_id FROM ($requested_countries) WHERE country IS NULL)
                THEN 'unknown_country'
            WHEN device_no < 1 OR device_no > device_count THEN 'bad_split'
            ELSE 'ok'
        END AS status,
        coalesce(nullif(device_id, ''), 'dev' || nullif(device_no, 0), 'local') AS device_id
    FROM run_requests
)
