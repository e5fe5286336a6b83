-- The events of the raw files, without their ids and JSON text, which differ from run to run.
-- uses: file_records
SELECT number AS source_line, source_game_id || ':' || source_team_id AS msg_key, 'player_game_record' AS event_type,
    '1.0.0' AS schema_version, 'boxscore-producer' AS producer_name, source_file, source_person_id, display_name,
    season_label, strftime(game_date, '%Y-%m-%dT00:00:00Z') AS game_date, points, source_row_hash
FROM file_records JOIN box_score_lines USING (line_id)
