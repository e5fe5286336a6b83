-- uses: flatten_events
SELECT source_team_id, arg_max(team_tricode, msg_offset) AS team_tricode, arg_max(team_city, msg_offset) AS team_city,
    arg_max(team_name, msg_offset) AS team_name, count(DISTINCT source_game_id) AS games_seen,
    coalesce(sum(points), 0)::BIGINT AS total_points, coalesce(sum(assists), 0)::BIGINT AS total_assists,
    coalesce(sum(rebounds_total), 0)::BIGINT AS total_rebounds, coalesce(sum(turnovers), 0)::BIGINT AS total_turnovers
FROM flatten_events
WHERE source_team_id IS NOT NULL
GROUP BY ALL
