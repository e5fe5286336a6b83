WITH candidates AS (
    SELECT season_label, source_person_id, display_name AS player_name, team_tricode,
        count(DISTINCT source_game_id) AS games, unnest(['points', 'assists', 'rebounds']) AS category,
        unnest([sum(points), sum(assists), sum(rebounds_total)])::BIGINT AS total
    FROM fact_player_game_stats
    JOIN dim_game USING (source_game_id) JOIN dim_team USING (source_team_id) JOIN dim_player USING (source_person_id)
    WHERE game_type = 'regular_season' AND regexp_matches(season_label, '[^\s\v\x85\pZ]')
    GROUP BY season_label, source_person_id, display_name, team_tricode
)
SELECT season_label, category,
    (row_number() OVER (
        PARTITION BY season_label, category ORDER BY total DESC, total / games DESC, player_name, source_person_id, team_tricode
    ))::INTEGER AS leader_rank,
    source_person_id, player_name, team_tricode, total, round(100 * total / games) / 100 AS per_game
FROM candidates
QUALIFY leader_rank <= 10
