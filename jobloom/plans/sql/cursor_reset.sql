SELECT *
FROM saved_cursors AS saved
WHERE device_id NOT IN (
        SELECT checked.device_id
        FROM ($run_request_check) AS checked
        JOIN run_requests USING (run_id)
        WHERE status = 'ok' AND override_checkpoint
    )
    AND NOT EXISTS (
        SELECT 1
        FROM cursor_events AS e
        WHERE e.kind = 'reset'
            AND e.device_id = saved.device_id
            AND coalesce(e.unit_id = saved.unit_id, true)
    )
