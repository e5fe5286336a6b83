-- uses: document_lines
SELECT *, total_points / games_played AS avg_points, total_assists / games_played AS avg_assists,
    total_rebounds / games_played AS avg_rebounds
FROM (
    SELECT coalesce(season_label, '') AS season_label, source_person_id, source_team_id, count(*) AS games_played,
        coalesce(sum(points), 0)::BIGINT AS total_points, coalesce(sum(assists), 0)::BIGINT AS total_assists,
        coalesce(sum(rebounds_total), 0)::BIGINT AS total_rebounds, coalesce(sum(steals), 0)::BIGINT AS total_steals,
        coalesce(sum(blocks), 0)::BIGINT AS total_blocks, coalesce(sum(turnovers), 0)::BIGINT AS total_turnovers,
        coalesce(sum(minutes_played_seconds), 0)::BIGINT AS total_minutes_seconds
    FROM document_lines
    WHERE source_person_id IS NOT NULL AND source_team_id IS NOT NULL
    GROUP BY ALL
)
