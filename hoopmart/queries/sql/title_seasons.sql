-- uses: game_meetings
SELECT source_team_id, season_label, count(*) AS finals_wins
FROM game_meetings
WHERE game_type = 'playoffs' AND season_label IS NOT NULL AND source_game_id[8] = '4' AND score > opponent_score
GROUP BY ALL
HAVING count(*) >= 4
