-- uses: appearances
SELECT source_game_id, source_team_id, team_name,
    sum(points)::BIGINT AS total_points, sum(assists)::BIGINT AS total_assists,
    sum(rebounds_total)::BIGINT AS total_rebounds, sum(steals)::BIGINT AS total_steals,
    sum(blocks)::BIGINT AS total_blocks, sum(turnovers)::BIGINT AS total_turnovers
FROM appearances
GROUP BY ALL
