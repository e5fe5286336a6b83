-- Each team's score in each known game.
SELECT source_game_id, source_team_id, game_type, season_label, game_date,
    coalesce(regexp_matches(season_label, '[^\s\v\x85\pZ]'), false) AS has_season, sum(points)::BIGINT AS score
FROM fact_player_game_stats JOIN dim_game USING (source_game_id)
GROUP BY ALL
