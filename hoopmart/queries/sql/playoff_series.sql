-- uses: playoff_games
SELECT season_label, series_key, parsed_round, min(teams[1]) AS team_one_id, max(teams[2]) AS team_two_id,
    count(*) FILTER (scores[1] > scores[2]) AS team_one_wins, count(*) FILTER (scores[2] > scores[1]) AS team_two_wins,
    count(*) AS games, max(game_date) AS latest_game_date
FROM playoff_games
WHERE len(teams) = 2
GROUP BY ALL
HAVING list_unique(flatten(list(teams))) = 2
