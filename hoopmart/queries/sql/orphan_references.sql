SELECT check_name, missing_value, count(*) AS row_count
FROM (
    SELECT 'fact_game', source_game_id FROM fact_player_game_stats ANTI JOIN dim_game USING (source_game_id)
    UNION ALL
    SELECT 'fact_team', source_team_id::VARCHAR FROM fact_player_game_stats ANTI JOIN dim_team USING (source_team_id)
    UNION ALL
    SELECT 'fact_player', source_person_id::VARCHAR FROM fact_player_game_stats ANTI JOIN dim_player USING (source_person_id)
    UNION ALL
    SELECT 'fact_position', position_code FROM fact_player_game_stats WHERE position_code NOT IN ('G', 'F', 'C', 'G-F', 'F-C', '')
    UNION ALL
    SELECT 'game_home_team', home_team_id::VARCHAR FROM dim_game ANTI JOIN dim_team ON source_team_id = home_team_id
    UNION ALL
    SELECT 'game_away_team', away_team_id::VARCHAR FROM dim_game ANTI JOIN dim_team ON source_team_id = away_team_id
) unmatched(check_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
