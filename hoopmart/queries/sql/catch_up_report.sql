-- The report of a catch-up run, apart from its run id.
-- uses: dated_listings, late_listed_games, clean_box_scores
WITH listed AS (
    SELECT source_game_id, last(game_date ORDER BY file_id, row_pos) AS game_date FROM dated_listings GROUP BY ALL
), missing AS (
    SELECT * FROM listed ANTI JOIN dim_game USING (source_game_id)
), fetched AS (
    SELECT * FROM clean_box_scores SEMI JOIN missing USING (source_game_id)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY source_game_id)
), failed AS (
    SELECT * FROM missing ANTI JOIN fetched USING (source_game_id)
), facts AS (
    SELECT arg_max(points, row_key) AS points FROM fetched GROUP BY source_game_id, source_team_id, source_person_id
    UNION ALL
    SELECT points FROM fact_player_game_stats ANTI JOIN fetched USING (source_game_id, source_team_id, source_person_id)
)
SELECT *, (SELECT count(*) FROM dim_game) + downloaded_games AS stored_games,
    (SELECT count(*) FROM facts) AS stored_facts,
    (SELECT coalesce(sum(points), 0)::BIGINT FROM facts) AS stored_points
FROM (
    SELECT (SELECT max(source_game_id) FROM dim_game) AS latest_game_id,
        (SELECT max(game_date) FROM dim_game) AS watermark_date,
        (SELECT min(left(season_label, 4))::INTEGER FROM read_season_files) AS scan_start_year,
        (SELECT count(*) FROM listed) AS discovered_games,
        (SELECT count(*) FROM listed SEMI JOIN dim_game USING (source_game_id)) AS already_loaded_candidates,
        (SELECT count(*) FROM missing) AS new_games,
        (SELECT count(*) FROM late_listed_games) AS late_games,
        (SELECT count(DISTINCT source_game_id) FROM fetched) AS downloaded_games,
        (SELECT count(*) FROM failed) AS failed_games,
        (SELECT coalesce(list(source_game_id ORDER BY game_date, source_game_id), []) FROM failed) AS failed_game_ids,
        (SELECT count(*) FROM fetched) AS streamed_events
)
