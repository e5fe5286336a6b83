-- uses: read_season_files
SELECT season_label, season_type, replace('games_' || season_label || '_' || season_type, ' ', '_') AS listing_name,
    count(file_id) AS listing_rows, count(DISTINCT game_id) AS unique_games
FROM (
    SELECT printf('%d-%02d', range, (range + 1) % 100) AS season_label,
        unnest(['Regular Season', 'Playoffs', 'Pre Season', 'All Star', 'PlayIn']) AS season_type
    FROM range(2000, 2026)
)
LEFT JOIN read_season_files USING (season_label, season_type)
GROUP BY ALL
