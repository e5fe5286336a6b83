WITH stored(table_name, key) AS (
    SELECT 'fact_player_game_stats', source_team_id || ':' || source_person_id || ':' || source_game_id
    FROM fact_player_game_stats
    UNION ALL SELECT 'dim_game', source_game_id FROM dim_game
    UNION ALL SELECT 'dim_team', source_team_id::VARCHAR FROM dim_team
    UNION ALL SELECT 'dim_player', source_person_id::VARCHAR FROM dim_player
    UNION ALL SELECT 'team_conferences', team_tricode FROM team_conferences
    UNION ALL SELECT 'player_game_docs', team.source_team_id || ':' || player.source_person_id || ':' || source_game_id
    FROM player_game_docs
)
SELECT listed AS table_name, count(stored.table_name) AS row_count, row_count - count(key) AS keyless_rows,
    count(key) - count(DISTINCT key) AS surplus_rows
FROM unnest(['fact_player_game_stats', 'dim_game', 'dim_team', 'dim_player', 'player_game_docs', 'team_conferences'])
    AS names(listed)
LEFT JOIN stored ON stored.table_name = listed
GROUP BY listed
