SELECT source_team_id,
    (row_number() OVER (PARTITION BY source_team_id ORDER BY total_points DESC, player_name, source_person_id))::INTEGER
        AS player_rank,
    source_person_id, player_name, games, total_points, round(10 * total_points / games) / 10 AS ppg,
    total_assists, round(10 * total_assists / games) / 10 AS apg, total_rebounds, round(10 * total_rebounds / games) / 10 AS rpg
FROM (
    SELECT source_team_id, source_person_id, display_name AS player_name, count(DISTINCT source_game_id) AS games,
        sum(points)::BIGINT AS total_points, sum(assists)::BIGINT AS total_assists,
        sum(rebounds_total)::BIGINT AS total_rebounds
    FROM fact_player_game_stats JOIN dim_team USING (source_team_id) JOIN dim_player USING (source_person_id)
    GROUP BY ALL
)
QUALIFY player_rank <= 10
