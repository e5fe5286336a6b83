-- uses: event_objects, payload_members
WITH payloads AS (
    SELECT msg_offset, count(kind) = count(*) AND count(*) FILTER (NOT omissible) = 36 AS fields_ok,
        bool_and(fits OR (nullable AND cell IS NULL)) AS values_ok, max(cell) FILTER (field = 'game_date') AS game_date
    FROM payload_members
    GROUP BY msg_offset
)
SELECT msg_offset, event ->> 'event_id' AS event_id,
    CASE
        WHEN event IS NULL THEN 'bad_json'
        WHEN (event ->> 'event_type') IS DISTINCT FROM 'player_game_record' THEN 'bad_type'
        WHEN (event ->> 'schema_version') IS DISTINCT FROM '1.0.0' THEN 'bad_version'
        WHEN json_type(event, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
        WHEN strftime(try_strptime(game_date, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') IS DISTINCT FROM game_date
            THEN 'bad_date'
        WHEN fields_ok IS NOT true THEN 'bad_fields'
        WHEN NOT values_ok THEN 'bad_value'
        ELSE 'valid'
    END AS verdict
FROM player_game_events LEFT JOIN event_objects USING (msg_offset) LEFT JOIN payloads USING (msg_offset)
