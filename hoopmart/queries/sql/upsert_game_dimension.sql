-- uses: file_records
WITH loaded AS (
    SELECT source_game_id, arg_max(game_type, number) AS game_type, arg_max(game_date, number) AS game_date,
        arg_max(season_label, number) AS season_label, arg_max(matchup_label, number) AS matchup_label,
        arg_max(source_team_id, number) FILTER (home_away = 'home') AS home_team_id,
        arg_max(source_team_id, number) FILTER (home_away = 'away') AS away_team_id
    FROM file_records
    GROUP BY source_game_id
)
SELECT coalesce(n.source_game_id, o.source_game_id) AS source_game_id, coalesce(n.game_type, o.game_type) AS game_type,
    coalesce(n.game_date, o.game_date) AS game_date, coalesce(n.season_label, o.season_label) AS season_label,
    coalesce(n.matchup_label, o.matchup_label) AS matchup_label,
    coalesce(n.home_team_id, o.home_team_id) AS home_team_id, coalesce(n.away_team_id, o.away_team_id) AS away_team_id,
    CASE WHEN n.source_game_id IS NULL THEN 'kept' WHEN o.source_game_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM loaded n FULL JOIN dim_game o ON n.source_game_id = o.source_game_id
