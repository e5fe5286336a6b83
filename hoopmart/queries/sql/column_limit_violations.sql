-- uses: clean_box_scores
SELECT line_id, row_key, column_name, 'too_long' AS rule, length(cell)::DOUBLE AS measured
FROM clean_box_scores
UNPIVOT (cell FOR column_name IN (
    source_game_id, team_city, team_name, team_tricode, team_slug, first_name, family_name, display_name, name_initial,
    player_slug, position_code, player_status_comment, jersey_number
))
WHERE length(cell) > CASE column_name
    WHEN 'team_tricode' THEN 3 WHEN 'position_code' THEN 10 WHEN 'jersey_number' THEN 10 WHEN 'source_game_id' THEN 20
    WHEN 'name_initial' THEN 50 WHEN 'player_slug' THEN 150 WHEN 'display_name' THEN 200
    WHEN 'player_status_comment' THEN 255 ELSE 100
END
UNION ALL
SELECT line_id, row_key, column_name, 'out_of_range', cell
FROM (
    SELECT line_id, row_key,
        COLUMNS('_made|_attempted|_percentage|rebounds_|assists|steals|blocks|turnovers|fouls_|points')::DOUBLE
    FROM clean_box_scores
)
UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_id, row_key))))
WHERE if(column_name LIKE '%percentage', abs(cell) > 9.9999, cell NOT BETWEEN -32768 AND 32767)
