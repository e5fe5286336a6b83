-- uses: event_records
SELECT 'PLAYED_IN' AS edge_type, source_person_id::VARCHAR AS src, source_game_id AS dst,
    source_team_id::VARCHAR AS edge_team, home_away, minutes_played_seconds AS seconds_played, points, assists, rebounds_total
FROM event_records
WHERE is_last
UNION ALL BY NAME
SELECT *, '' AS edge_team
FROM (
    SELECT 'REPRESENTED_TEAM', source_person_id::VARCHAR, source_team_id::VARCHAR FROM event_records
    UNION
    SELECT 'HAS_POSITION', source_person_id::VARCHAR, coalesce(position_code, '') FROM event_records
    UNION
    SELECT 'ON_DATE', source_game_id, strftime(game_date, '%Y%m%d') FROM event_records WHERE game_date IS NOT NULL
) edges(edge_type, src, dst)
