SELECT
    run_id,
    unit_idx,
    device_id,
    unit_id,
    CASE WHEN override_checkpoint THEN 0 ELSE coalesce(next_start, 0) END AS start_index
FROM ($run_units)
LEFT JOIN saved_cursors USING (device_id, unit_id)
WHERE owned
