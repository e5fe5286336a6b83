SELECT season_label, count(DISTINCT source_game_id) AS games, count(DISTINCT source_team_id) AS teams,
    sum(points)::BIGINT AS total_points,
    round(100 * total_points / count(DISTINCT (source_game_id, source_team_id))) / 100 AS avg_team_points
FROM fact_player_game_stats JOIN dim_game USING (source_game_id)
WHERE game_type = 'regular_season' AND regexp_matches(season_label, '[^\s\v\x85\pZ]')
GROUP BY season_label
