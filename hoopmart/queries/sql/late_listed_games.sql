-- uses: dated_listings
SELECT source_game_id, game_date, season_label, season_type,
    ((SELECT max(game_date) FROM dim_game) - game_date)::INTEGER AS days_behind
FROM dated_listings ANTI JOIN dim_game USING (source_game_id)
QUALIFY row_number() OVER (PARTITION BY source_game_id ORDER BY file_id DESC, row_pos DESC) = 1 AND days_behind >= 0
