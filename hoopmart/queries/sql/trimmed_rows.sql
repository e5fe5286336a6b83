-- The flattened rows with trimmed text, blank as null, and the game id as it was written.
-- uses: flatten_box_scores
SELECT line_id, row_key, source_game_id AS written_game_id,
    nullif(regexp_replace(COLUMNS(* EXCLUDE (line_id, row_key)), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS '\0'
FROM flatten_box_scores
