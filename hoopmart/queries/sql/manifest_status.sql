-- uses: download_states
SELECT *, if(expected_games = completed_games, 'complete', 'incomplete') AS status,
    if(bool_and(expected_games = completed_games) OVER (), 0, 2) AS exit_code
FROM (
    SELECT season_label, season_type, count(DISTINCT game_id) AS expected_games,
        count(DISTINCT game_id) FILTER (downloaded) AS completed_games
    FROM download_states
    GROUP BY ALL
)
