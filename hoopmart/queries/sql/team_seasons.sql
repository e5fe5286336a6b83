SELECT source_team_id, season_label, count(DISTINCT source_game_id) AS games, sum(points)::BIGINT AS total_points,
    round(10 * total_points / games) / 10 AS ppg
FROM fact_player_game_stats JOIN dim_game USING (source_game_id) JOIN dim_team USING (source_team_id)
WHERE regexp_matches(season_label, '[^\s\v\x85\pZ]')
GROUP BY source_team_id, season_label
