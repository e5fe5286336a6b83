SELECT source_game_id, source_team_id, source_person_id, game_date, row_number() OVER career AS game_number, points,
    (sum(points) OVER career)::BIGINT AS career_points, avg(points) OVER (career ROWS 4 PRECEDING) AS form_points,
    (game_date - lag(game_date) OVER career)::INTEGER AS rest_days
FROM fact_player_game_stats JOIN dim_game USING (source_game_id)
WHERE minutes_played_seconds > 0 AND game_date IS NOT NULL
WINDOW career AS (PARTITION BY source_person_id ORDER BY game_date, source_game_id, source_team_id)
