-- uses: dated_listings
SELECT source_game_id, last(game_date ORDER BY file_id, row_pos) AS game_date,
    row_number() OVER (ORDER BY source_game_id) AS fetch_order
FROM dated_listings listed
WHERE NOT EXISTS (
    SELECT 1 FROM dim_game
    WHERE left(source_game_id, 3) = left(listed.source_game_id, 3) AND source_game_id >= listed.source_game_id
)
GROUP BY source_game_id
