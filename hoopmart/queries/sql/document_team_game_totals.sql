-- uses: document_lines
SELECT source_game_id, source_team_id,
    coalesce(sum(points), 0)::BIGINT AS total_points, coalesce(sum(assists), 0)::BIGINT AS total_assists,
    coalesce(sum(rebounds_total), 0)::BIGINT AS total_rebounds, coalesce(sum(steals), 0)::BIGINT AS total_steals,
    coalesce(sum(blocks), 0)::BIGINT AS total_blocks, coalesce(sum(turnovers), 0)::BIGINT AS total_turnovers,
    coalesce(sum(field_goals_made), 0)::BIGINT AS total_field_goals_made,
    coalesce(sum(field_goals_attempted), 0)::BIGINT AS total_field_goals_attempted,
    coalesce(sum(three_pointers_made), 0)::BIGINT AS total_three_pointers_made,
    coalesce(sum(three_pointers_attempted), 0)::BIGINT AS total_three_pointers_attempted,
    coalesce(sum(free_throws_made), 0)::BIGINT AS total_free_throws_made,
    coalesce(sum(free_throws_attempted), 0)::BIGINT AS total_free_throws_attempted,
    coalesce(sum(minutes_played_seconds), 0)::BIGINT AS total_minutes_seconds
FROM document_lines
WHERE source_game_id IS NOT NULL AND source_team_id IS NOT NULL
GROUP BY ALL
