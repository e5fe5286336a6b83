SELECT *, (round(100 * total_points / games_played) / 100)::DECIMAL(10, 2) AS avg_points,
    (round(100 * total_assists / games_played) / 100)::DECIMAL(10, 2) AS avg_assists,
    (round(100 * total_rebounds / games_played) / 100)::DECIMAL(10, 2) AS avg_rebounds
FROM (
    SELECT coalesce(season_label, 'UNKNOWN') AS season_label, source_person_id, source_team_id,
        count(DISTINCT source_game_id) AS games_played,
        sum(points)::BIGINT AS total_points, sum(assists)::BIGINT AS total_assists,
        sum(rebounds_total)::BIGINT AS total_rebounds, sum(steals)::BIGINT AS total_steals,
        sum(blocks)::BIGINT AS total_blocks, sum(turnovers)::BIGINT AS total_turnovers,
        sum(minutes_played_seconds)::BIGINT AS total_minutes_seconds
    FROM fact_player_game_stats JOIN dim_game USING (source_game_id)
    GROUP BY ALL
)
