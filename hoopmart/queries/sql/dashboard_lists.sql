-- The dashboard's payload, apart from the time of its last update.
-- uses: dashboard_team_board, dashboard_player_leaders
WITH leaders AS (
    SELECT category, leader_rank,
        struct_pack(source_person_id, display_name, team_tricode := state.team_tricode, total_points, total_assists,
            total_rebounds, player_rows_seen) AS player
    FROM dashboard_player_leaders JOIN dashboard_state state ON entity = 'player' AND entity_id = source_person_id
)
SELECT true AS ready,
    (
        SELECT coalesce(list(struct_pack(source_team_id, team_tricode, team_name, games_seen, total_points,
            points_per_game, total_assists, total_rebounds, total_turnovers) ORDER BY board_rank), [])
        FROM dashboard_team_board
    ) AS team_leaderboard,
    coalesce(list(player ORDER BY leader_rank) FILTER (category = 'points'), []) AS top_scorers,
    coalesce(list(player ORDER BY leader_rank) FILTER (category = 'assists'), []) AS top_assists,
    coalesce(list(player ORDER BY leader_rank) FILTER (category = 'rebounds'), []) AS top_rebounds
FROM leaders
