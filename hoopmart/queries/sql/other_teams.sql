-- uses: named_teams, game_sides
SELECT *, count(*) OVER () AS other_teams_count
FROM named_teams
WHERE source_team_id NOT IN (SELECT source_team_id FROM game_sides WHERE game_type = 'regular_season')
