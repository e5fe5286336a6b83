-- uses: event_objects
SELECT msg_offset, event ->> 'event_id' AS event_id, msg_key, msg_time
FROM event_objects
QUALIFY event_id IS NULL OR msg_offset = min(msg_offset) OVER (PARTITION BY event_id)
