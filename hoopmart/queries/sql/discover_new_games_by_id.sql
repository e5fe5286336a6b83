-- uses: scanned_games
SELECT source_game_id, game_date, row_number() OVER (ORDER BY source_game_id) AS fetch_order
FROM scanned_games
WHERE incremental_mode = 'id' AND is_new
