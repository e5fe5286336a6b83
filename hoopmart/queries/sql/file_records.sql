-- The complete records of the raw files, repeats included.
-- uses: fingerprinted_rows, enrich_game_metadata
SELECT * FROM fingerprinted_rows JOIN enrich_game_metadata USING (source_game_id, source_team_id)
