-- uses: flatten_events
SELECT game_team_key, source_game_id, source_team_id, arg_max(team_tricode, msg_offset) AS team_tricode,
    arg_max(team_city, msg_offset) AS team_city, arg_max(team_name, msg_offset) AS team_name, count(*) AS player_rows_seen,
    coalesce(sum(points), 0)::BIGINT AS team_points, coalesce(sum(assists), 0)::BIGINT AS team_assists,
    coalesce(sum(rebounds_total), 0)::BIGINT AS team_rebounds, coalesce(sum(turnovers), 0)::BIGINT AS team_turnovers
FROM flatten_events
WHERE game_team_key IS NOT NULL
GROUP BY ALL
