SELECT source_game_id, source_team_id, source_person_id, rule
FROM (
    SELECT *, unnest(['points', 'rebounds', 'shots', 'negative', 'idle']) AS rule,
        unnest([
            points <> 2 * field_goals_made + three_pointers_made + free_throws_made,
            rebounds_total <> rebounds_offensive + rebounds_defensive,
            field_goals_made > field_goals_attempted OR three_pointers_made > three_pointers_attempted
                OR free_throws_made > free_throws_attempted,
            list_min(counts) < 0,
            minutes_played_seconds = 0 AND list_distinct(counts) <> [0]
        ]) AS broken
    FROM (
        SELECT *, [*COLUMNS('_seconds|_made|_attempted|rebounds_|assists|steals|blocks|turnovers|fouls_|^points')] AS counts
        FROM fact_player_game_stats
    )
)
WHERE broken
