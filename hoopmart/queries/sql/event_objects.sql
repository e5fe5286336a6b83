-- The messages whose value is a whole JSON object.
SELECT msg_offset, msg_key, msg_time, msg_value::JSON AS event
FROM player_game_events
WHERE CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END
