-- The facts of known games and players, once for every known team that the player ever represented.
WITH played AS (
    SELECT * FROM fact_player_game_stats JOIN dim_game USING (source_game_id) JOIN dim_player USING (source_person_id)
)
SELECT played.* EXCLUDE (source_team_id), represented.source_team_id, team_name
FROM played
JOIN (SELECT DISTINCT source_person_id, source_team_id, team_name FROM played JOIN dim_team USING (source_team_id)) represented
    USING (source_person_id)
