-- uses: event_records
SELECT source_team_id, count(DISTINCT source_game_id) AS games, count(*) FILTER (is_last) AS stat_lines,
    (sum(points) FILTER (is_last))::BIGINT AS total_points, (sum(assists) FILTER (is_last))::BIGINT AS total_assists,
    (sum(rebounds_total) FILTER (is_last))::BIGINT AS total_rebounds, count(*) FILTER (NOT is_last) AS superseded_events,
    coalesce(sum(points) FILTER (NOT is_last), 0)::BIGINT AS superseded_points
FROM event_records
GROUP BY ALL
