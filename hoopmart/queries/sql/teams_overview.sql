-- uses: named_teams, game_sides
WITH careers AS (
    SELECT source_team_id, source_person_id, display_name, sum(points) AS points, sum(assists) AS assists
    FROM fact_player_game_stats JOIN dim_game USING (source_game_id) JOIN dim_player USING (source_person_id)
    WHERE game_type = 'regular_season'
    GROUP BY ALL
), leaders AS (
    SELECT source_team_id, first(display_name ORDER BY points DESC, display_name) AS scorer,
        first(display_name ORDER BY assists DESC, display_name) AS passer
    FROM careers
    GROUP BY ALL
), finals_winners AS (
    SELECT * FROM game_sides
    WHERE game_type = 'playoffs' AND source_game_id[8] = '4'
    QUALIFY row_number() OVER (PARTITION BY source_game_id ORDER BY score DESC, source_team_id) = 1
), champions AS (
    SELECT source_team_id AS champion FROM finals_winners GROUP BY source_team_id, season_label HAVING count(*) >= 4
)
SELECT source_team_id, tricode, name, coalesce(scorer, 'No data') AS top_scorer, coalesce(passer, 'No data') AS top_assist,
    (SELECT count(*) FROM champions WHERE champion = source_team_id) AS titles
FROM named_teams LEFT JOIN leaders USING (source_team_id)
WHERE source_team_id IN (SELECT source_team_id FROM game_sides WHERE game_type = 'regular_season')
