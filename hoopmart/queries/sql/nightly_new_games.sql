-- uses: discover_new_games_by_date, clean_box_scores
WITH fetched AS (
    SELECT source_game_id, line_id, points,
        row_key = max(row_key) OVER (PARTITION BY line_id, source_game_id, source_team_id, source_person_id) AS wins
    FROM clean_box_scores
    QUALIFY line_id = max(line_id) OVER (PARTITION BY source_game_id)
)
SELECT source_game_id, game_date, if(line_id IS NULL, 'failed', 'streamed') AS status, line_id,
    count(line_id) AS streamed_events, count(*) FILTER (wins) AS loaded_rows,
    coalesce(sum(points) FILTER (wins), 0)::BIGINT AS loaded_points
FROM discover_new_games_by_date LEFT JOIN fetched USING (source_game_id)
GROUP BY ALL
