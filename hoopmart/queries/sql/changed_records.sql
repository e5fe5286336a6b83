-- uses: fingerprinted_rows
SELECT source_game_id, source_team_id, source_person_id, r.source_row_hash, f.source_row_hash AS stored_hash,
    CASE
        WHEN f.points IS NULL THEN 'new'
        WHEN f.source_row_hash IS NULL THEN 'unknown'
        WHEN f.source_row_hash = r.source_row_hash THEN 'unchanged'
        ELSE 'changed'
    END AS status
FROM fingerprinted_rows r LEFT JOIN fact_player_game_stats f USING (source_game_id, source_team_id, source_person_id)
WHERE is_last
