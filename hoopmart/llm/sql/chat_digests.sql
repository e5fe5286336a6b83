-- What must come back from formatted conversations, computed from their turns without formatting them.
WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS role, coalesce(text, '') AS text,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, coalesce(role, ''), coalesce(text, '')) AS place,
           '<\\*(\|(im_start|im_sep|im_next|im_end|endoftext)\||/?s|unk)>|\[\\*/?INST\]' AS control
    FROM conversations
), sized AS (
    SELECT *, length(text) + len(regexp_extract_all(text, control))
              + CASE WHEN role = lag(role) OVER (PARTITION BY conv_id ORDER BY place) THEN length('<|im_next|>')
                     ELSE length('<|im_start|><|im_sep|><|im_end|>' || role) + len(regexp_extract_all(role, control))
                END AS chars
    FROM turns
)
SELECT conv_id,
       count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
       coalesce(sum(length(text)) FILTER (role = 'assistant'), 0)::BIGINT AS loss_chars,
       sha256(coalesce(string_agg(text, '' ORDER BY place) FILTER (role = 'assistant'), '')) AS loss_sha256,
       sum(chars)::BIGINT AS formatted_chars
FROM sized
GROUP BY conv_id
