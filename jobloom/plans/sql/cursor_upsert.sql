WITH latest AS (
    SELECT *
    FROM (
        SELECT device_id, unit_id, next_start, NULL::BIGINT AS last_seq FROM saved_cursors
        UNION ALL
        SELECT device_id, unit_id, next_start, seq
        FROM cursor_events
        WHERE kind = 'set' AND unit_id IS NOT NULL AND next_start IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY device_id, unit_id ORDER BY last_seq DESC NULLS LAST) = 1
)
SELECT *
FROM latest
WHERE NOT EXISTS (
    SELECT 1
    FROM cursor_events AS e
    WHERE e.kind = 'reset'
        AND e.device_id = latest.device_id
        AND coalesce(e.unit_id = latest.unit_id, true)
        AND coalesce(e.seq > latest.last_seq, true)
)
