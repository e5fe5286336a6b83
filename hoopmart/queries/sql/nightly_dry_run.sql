-- uses: scan_ranges, scanned_games
SELECT incremental_mode, latest_game_id, watermark_date, scan_start_year, count(source_game_id) AS discovered_games,
    count(*) FILTER (is_loaded) AS already_loaded_candidates, count(*) FILTER (is_new) AS new_games,
    coalesce(list(source_game_id ORDER BY if(incremental_mode = 'date', game_date, NULL), source_game_id) FILTER (is_new), [])[:20]
        AS new_game_ids_preview
FROM scan_ranges LEFT JOIN scanned_games USING (incremental_mode)
GROUP BY incremental_mode, latest_game_id, watermark_date, scan_start_year
