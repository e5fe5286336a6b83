WITH runs AS (
    SELECT source_person_id, source_team_id, game_date, points,
        row_number() OVER (PARTITION BY source_person_id ORDER BY game_date, source_game_id, source_team_id) AS place,
        row_number() OVER (PARTITION BY source_person_id, source_team_id ORDER BY game_date, source_game_id) AS place_in_team
    FROM fact_player_game_stats JOIN dim_game USING (source_game_id)
    WHERE game_type IN ('regular_season', 'playoffs') AND game_date IS NOT NULL
)
SELECT source_person_id, (row_number() OVER (PARTITION BY source_person_id ORDER BY min(place)))::INTEGER AS stint_num,
    source_team_id, min(game_date) AS first_date, max(game_date) AS last_date, count(*) AS games,
    sum(points)::BIGINT AS total_points, max(place) = max(max(place)) OVER (PARTITION BY source_person_id) AS is_current
FROM runs
GROUP BY source_person_id, source_team_id, place - place_in_team
