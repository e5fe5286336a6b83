-- uses: flatten_events
SELECT source_person_id, arg_max(display_name, msg_offset) AS display_name,
    arg_max(team_tricode, msg_offset) AS team_tricode, count(*) AS player_rows_seen,
    coalesce(sum(points), 0)::BIGINT AS total_points, coalesce(sum(assists), 0)::BIGINT AS total_assists,
    coalesce(sum(rebounds_total), 0)::BIGINT AS total_rebounds
FROM flatten_events
WHERE source_person_id IS NOT NULL
GROUP BY ALL
