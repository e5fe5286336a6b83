-- uses: download_states
SELECT folder, season_label, season_type, count(*) AS expected_game_count,
    count(*) FILTER (downloaded) AS completed_game_count, list(game_id ORDER BY game_id) AS expected_game_ids,
    coalesce(list(game_id ORDER BY game_id) FILTER (downloaded), []) AS completed_game_ids,
    coalesce(list(game_id ORDER BY game_id) FILTER (failed), []) AS failed_game_ids
FROM download_states
GROUP BY ALL
