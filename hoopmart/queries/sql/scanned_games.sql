-- The games that each incremental mode sees, and which of them it takes to be new.
-- uses: scan_ranges, dated_listings
SELECT incremental_mode, source_game_id, game_date,
    incremental_mode = 'date' AND stored IS NOT NULL AS is_loaded,
    NOT is_loaded AND coalesce(if(incremental_mode = 'date', game_date > watermark_date, source_game_id > latest_game_id), true)
        AS is_new
FROM dated_listings JOIN scan_ranges ON left(season_label, 4)::INTEGER BETWEEN scan_start_year AND 2026
LEFT JOIN (SELECT source_game_id, true AS stored FROM dim_game) USING (source_game_id)
QUALIFY row_number() OVER (PARTITION BY incremental_mode, source_game_id ORDER BY file_id DESC, row_pos DESC) = 1
