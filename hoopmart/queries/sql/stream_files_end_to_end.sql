-- uses: file_records
SELECT source_game_id, source_team_id, game_type, season_label, game_date, home_away, count(*) AS events_consumed,
    count(*) FILTER (is_last) AS stat_lines, (sum(points) FILTER (is_last))::BIGINT AS total_points,
    (sum(assists) FILTER (is_last))::BIGINT AS total_assists, (sum(rebounds_total) FILTER (is_last))::BIGINT AS total_rebounds
FROM file_records
GROUP BY ALL
