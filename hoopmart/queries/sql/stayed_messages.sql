-- The messages that screening leaves, without their offsets, since any one copy of an event may stay.
-- uses: event_objects
WITH sent AS (
    SELECT msg_time, event ->> 'event_id' AS event_id, event ->> 'ingested_at_utc' AS written,
        try_strptime(written, '%Y-%m-%dT%H:%M:%SZ') AS parsed,
        if(strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = written, timezone('UTC', parsed), NULL) AS sent_at,
        epoch_us(msg_time) - epoch_us(sent_at) AS delay
    FROM event_objects
)
SELECT event_id, sent_at,
    CASE WHEN event_id IS NULL OR sent_at IS NULL OR delay < 0 THEN 'unchecked' WHEN delay > 3600000000 THEN 'late' ELSE 'on_time' END
        AS route,
    if(route = 'late', delay // 1000000, NULL) AS delay_seconds
FROM sent
QUALIFY route <> 'on_time' OR row_number() OVER (PARTITION BY event_id, sent_at, route) = 1
