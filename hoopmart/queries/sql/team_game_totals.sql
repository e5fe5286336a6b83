SELECT source_game_id, source_team_id, strftime(game_date, '%Y%m%d')::INTEGER AS date_key,
    sum(points)::BIGINT AS total_points, sum(assists)::BIGINT AS total_assists,
    sum(rebounds_total)::BIGINT AS total_rebounds, sum(steals)::BIGINT AS total_steals,
    sum(blocks)::BIGINT AS total_blocks, sum(turnovers)::BIGINT AS total_turnovers,
    sum(field_goals_made)::BIGINT AS total_field_goals_made,
    sum(field_goals_attempted)::BIGINT AS total_field_goals_attempted,
    sum(three_pointers_made)::BIGINT AS total_three_pointers_made,
    sum(three_pointers_attempted)::BIGINT AS total_three_pointers_attempted,
    sum(free_throws_made)::BIGINT AS total_free_throws_made,
    sum(free_throws_attempted)::BIGINT AS total_free_throws_attempted,
    sum(minutes_played_seconds)::BIGINT AS total_minutes_seconds
FROM fact_player_game_stats JOIN dim_game USING (source_game_id)
GROUP BY ALL
