-- uses: download_states
SELECT season_label, season_type, game_id,
    row_number() OVER (PARTITION BY season_label, season_type ORDER BY game_id) AS fetch_order, failed AS failed_before
FROM (SELECT DISTINCT season_label, season_type, game_id, failed FROM download_states WHERE NOT downloaded)
