-- uses: event_objects, validate_events
SELECT producer_run_id, count(*) AS messages, count(DISTINCT event_id) AS distinct_events,
    count(*) FILTER (verdict <> 'valid') AS invalid_messages,
    count(DISTINCT event ->> '$.payload.source_game_id') FILTER (verdict = 'valid') AS games,
    min(line) AS first_line, max(line) AS last_line, max(line) - min(line) + 1 - count(DISTINCT line) AS missing_lines,
    min(msg_time) AS first_arrival, max(msg_time) AS last_arrival
FROM (
    SELECT *, event ->> '$.trace.producer_run_id' AS producer_run_id,
        CASE WHEN json_type(event, '$.trace.source_line') LIKE '%BIGINT' THEN (event ->> '$.trace.source_line')::BIGINT END AS line
    FROM event_objects JOIN validate_events USING (msg_offset)
)
WHERE producer_run_id IS NOT NULL
GROUP BY producer_run_id
