-- uses: event_records
WITH loaded AS (
    SELECT * FROM event_records WHERE is_last
), games AS (
    SELECT source_game_id, arg_max(game_type, msg_offset) AS game_type, arg_max(season_label, msg_offset) AS season_label,
        arg_max(game_date, msg_offset) AS game_date
    FROM event_records
    GROUP BY source_game_id
), merged AS (
    SELECT source_game_id, source_team_id, source_person_id,
        CASE WHEN coalesce(position_code, '') IN ('G', 'F', 'C', 'G-F', 'F-C', '') THEN coalesce(position_code, '') END AS position_code,
        minutes_played_seconds, field_goals_made, field_goals_attempted,
        TRY_CAST(field_goals_percentage::VARCHAR AS DECIMAL(5, 4)) AS field_goals_percentage, three_pointers_made,
        three_pointers_attempted,
        TRY_CAST(three_pointers_percentage::VARCHAR AS DECIMAL(5, 4)) AS three_pointers_percentage, free_throws_made,
        free_throws_attempted, TRY_CAST(free_throws_percentage::VARCHAR AS DECIMAL(5, 4)) AS free_throws_percentage,
        rebounds_offensive, rebounds_defensive, rebounds_total, assists, steals, blocks, turnovers, fouls_personal,
        points, TRY_CAST(round(plus_minus_points) AS INTEGER) AS plus_minus_points, player_status_comment,
        source_row_hash,
        if(stored, 'updated', 'inserted') AS action
    FROM loaded
    LEFT JOIN (SELECT source_game_id, source_team_id, source_person_id, true AS stored FROM fact_player_game_stats)
        USING (source_game_id, source_team_id, source_person_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (created_at, updated_at), 'kept' AS action
    FROM fact_player_game_stats ANTI JOIN loaded USING (source_game_id, source_team_id, source_person_id)
)
SELECT merged.* EXCLUDE (action), coalesce(n.game_type, o.game_type) AS game_type,
    coalesce(n.season_label, o.season_label) AS season_label, coalesce(n.game_date, o.game_date) AS game_date, action
FROM merged LEFT JOIN games n USING (source_game_id) LEFT JOIN dim_game o USING (source_game_id)
