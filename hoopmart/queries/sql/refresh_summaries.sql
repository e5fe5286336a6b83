-- uses: team_game_totals, player_season_totals
SELECT 'agg_team_game_totals' AS table_name, count(*) AS row_count, coalesce(sum(total_points), 0)::BIGINT AS total_points
FROM team_game_totals
UNION ALL
SELECT 'agg_player_season_totals', count(*), coalesce(sum(total_points), 0)::BIGINT FROM player_season_totals
