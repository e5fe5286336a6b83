-- uses: event_records
WITH lines AS (
    SELECT *, arg_max(source_team_id, msg_offset) FILTER (home_away = 'home') OVER game AS home_team_id,
        arg_max(source_team_id, msg_offset) FILTER (home_away = 'away') OVER game AS away_team_id
    FROM event_records
    WHERE is_last
    WINDOW game AS (PARTITION BY source_game_id)
)
SELECT source_game_id, home_team_id, away_team_id,
    (sum(points) FILTER (source_team_id = home_team_id))::BIGINT AS home_points,
    (sum(points) FILTER (source_team_id = away_team_id))::BIGINT AS away_points,
    CASE WHEN home_team_id <> away_team_id THEN ['away', 'level', 'home'][sign(home_points - away_points) + 2] END AS leader,
    count(*) AS stat_lines
FROM lines
GROUP BY source_game_id, home_team_id, away_team_id
