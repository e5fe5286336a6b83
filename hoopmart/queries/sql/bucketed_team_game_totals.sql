-- uses: team_game_totals
SELECT * FROM team_game_totals
