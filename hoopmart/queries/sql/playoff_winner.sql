-- uses: playoff_games, named_teams
SELECT season_label, source_team_id, tricode, name, source_game_id, game_date
FROM (SELECT * FROM playoff_games QUALIFY source_game_id = max(source_game_id) OVER (PARTITION BY season_label))
JOIN named_teams ON source_team_id = if(scores[2] > scores[1], teams[2], teams[1])
WHERE len(teams) = 2
