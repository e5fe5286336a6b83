SELECT source_game_id, game_date, coalesce(home.team_tricode, '?') AS home_team, coalesce(away.team_tricode, '?') AS away_team,
    count(DISTINCT f.source_team_id) AS teams_in_stats, count(DISTINCT source_person_id) AS players_in_stats,
    count(*) OVER () AS missing_games_count
FROM dim_game
LEFT JOIN fact_player_game_stats f USING (source_game_id)
LEFT JOIN dim_team home ON home.source_team_id = home_team_id
LEFT JOIN dim_team away ON away.source_team_id = away_team_id
WHERE game_type = 'regular_season' AND NOT coalesce(regexp_matches(season_label, '[^\s\v\x85\pZ]'), false)
GROUP BY source_game_id, game_date, home_team, away_team
