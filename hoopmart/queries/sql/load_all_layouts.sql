-- uses: file_records
SELECT unnest(['star', 'document', 'graph']) AS layout, (SELECT count(*) FROM file_records) AS records_read,
    count(*) AS stat_lines, count(DISTINCT source_game_id) AS games, count(DISTINCT source_team_id) AS teams,
    count(DISTINCT source_person_id) AS players,
    coalesce(sum(points), 0)::BIGINT AS total_points, coalesce(sum(assists), 0)::BIGINT AS total_assists,
    coalesce(sum(rebounds_total), 0)::BIGINT AS total_rebounds
FROM file_records
WHERE is_last
