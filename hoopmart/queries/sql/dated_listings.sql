-- The listing rows with a game id and a usable date.
-- uses: read_season_files
SELECT file_id, row_pos, season_label, season_type, game_id AS source_game_id, TRY_CAST(head AS DATE) AS game_date
FROM (SELECT *, left(regexp_replace(game_date, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 10) AS head FROM read_season_files)
WHERE game_id IS NOT NULL AND regexp_full_match(head, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND TRY_CAST(head AS DATE) IS NOT NULL
