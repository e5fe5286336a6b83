-- The playoff games with a season, with their known teams and scores in the order of the team ids.
-- uses: game_sides
SELECT source_game_id, season_label, game_date, list(source_team_id ORDER BY source_team_id) AS teams,
    list(score ORDER BY source_team_id) AS scores,
    CASE WHEN source_game_id[8] IN ('1', '2', '3', '4') THEN source_game_id[8]::INTEGER END AS parsed_round,
    if(parsed_round IS NULL, teams[1] || '-' || teams[2], source_game_id[:9]) AS series_key
FROM game_sides JOIN dim_team USING (source_team_id)
WHERE game_type = 'playoffs' AND has_season
GROUP BY source_game_id, season_label, game_date
