-- uses: appearances
SELECT *, round(100 * total_points / games_played) / 100 AS avg_points,
    round(100 * total_assists / games_played) / 100 AS avg_assists,
    round(100 * total_rebounds / games_played) / 100 AS avg_rebounds
FROM (
    SELECT season_label, source_person_id, source_team_id, display_name AS player_name, team_name, count(*) AS games_played,
        sum(points)::BIGINT AS total_points, sum(assists)::BIGINT AS total_assists,
        sum(rebounds_total)::BIGINT AS total_rebounds
    FROM appearances
    WHERE season_label IS NOT NULL
    GROUP BY ALL
)
