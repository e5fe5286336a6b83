-- uses: read_season_files
WITH listed AS (
    SELECT game_id AS source_game_id, first(season_label ORDER BY file_id, row_pos) AS listed_label
    FROM read_season_files GROUP BY game_id
)
SELECT source_game_id,
    coalesce(listed_label, strftime(game_date - INTERVAL 9 MONTH, '%Y-') || strftime(game_date + INTERVAL 3 MONTH, '%y'))
        AS season_label,
    CASE WHEN listed_label IS NOT NULL THEN 'listing' WHEN game_date IS NOT NULL THEN 'date' ELSE 'none' END AS label_source
FROM dim_game g LEFT JOIN listed USING (source_game_id)
WHERE NOT coalesce(regexp_matches(g.season_label, '[^\s\v\x85\pZ]'), false)
