-- What the estimates of distinct players and games approximate.
SELECT source_team_id, if(season IS NULL, 'all_time', 'season') AS scope, coalesce(season, '') AS season_label,
    count(*) AS stat_lines, count(DISTINCT source_person_id) AS players, count(DISTINCT source_game_id) AS games
FROM (SELECT *, season_label AS season FROM fact_player_game_stats JOIN dim_game USING (source_game_id))
WHERE regexp_matches(season, '[^\s\v\x85\pZ]')
GROUP BY source_team_id, ROLLUP (season)
