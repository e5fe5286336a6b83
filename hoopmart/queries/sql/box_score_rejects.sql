-- uses: line_members, trimmed_rows, unreadable_numbers
SELECT line_id, -1 AS row_key, source_file,
    CASE WHEN NOT json_valid(body) THEN 'bad_json' WHEN json_type(body) <> 'OBJECT' THEN 'bad_json' ELSE 'no_game_id' END AS reason,
    []::VARCHAR[] AS bad_fields
FROM box_score_lines ANTI JOIN line_members USING (line_id)
WHERE regexp_matches(body, '[^\s\v\x85\pZ]')
UNION ALL
SELECT line_id, row_key, source_file, if(source_game_id IS NULL, 'no_game_id', 'bad_number'),
    if(source_game_id IS NULL, [], bad_fields)
FROM trimmed_rows JOIN box_score_lines USING (line_id) LEFT JOIN unreadable_numbers USING (line_id, row_key)
WHERE source_game_id IS NULL OR bad_fields IS NOT NULL
