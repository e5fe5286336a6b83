-- uses: event_records, document_lines
SELECT source_game_id, source_team_id, team_city, team_name, team_tricode, team_slug, source_person_id, first_name,
    family_name, display_name, name_initial, player_slug, position_code, player_status_comment, jersey_number,
    minutes_played_seconds, field_goals_made, field_goals_attempted, field_goals_percentage, three_pointers_made,
    three_pointers_attempted, three_pointers_percentage, free_throws_made, free_throws_attempted,
    free_throws_percentage, rebounds_offensive, rebounds_defensive, rebounds_total, assists, steals, blocks,
    turnovers, fouls_personal, points, plus_minus_points, game_type, season_label, game_date, matchup_label,
    home_away, source_row_hash,
    if(stored, 'updated', 'inserted') AS action
FROM event_records
LEFT JOIN (SELECT DISTINCT source_game_id, source_team_id, source_person_id, true AS stored FROM document_lines)
    USING (source_game_id, source_team_id, source_person_id)
WHERE is_last
UNION ALL BY NAME
SELECT * EXCLUDE (doc_id, created_at, updated_at), 'kept' AS action
FROM document_lines ANTI JOIN event_records USING (source_game_id, source_team_id, source_person_id)
