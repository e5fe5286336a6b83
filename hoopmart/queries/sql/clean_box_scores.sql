-- uses: trimmed_rows, unreadable_numbers, minutes_to_seconds
WITH numbers AS (
    SELECT line_id, row_key,
        coalesce(TRY_CAST(trunc(TRY_CAST(COLUMNS('(team|person)_id') AS DECIMAL(38, 15))) AS BIGINT), 0),
        coalesce(TRY_CAST(trunc(TRY_CAST(
            COLUMNS('_made|_attempted|rebounds_|assists|steals|blocks|turnovers|fouls_|^points') AS DOUBLE
        )) AS INTEGER), 0),
        TRY_CAST(COLUMNS('_percentage|plus_minus') AS DOUBLE)
    FROM trimmed_rows
)
SELECT line_id, row_key, written_game_id AS source_game_id, n.source_team_id,
    coalesce(team_city, '') AS team_city, coalesce(team_name, '') AS team_name,
    coalesce(team_tricode, '') AS team_tricode, coalesce(team_slug, '') AS team_slug, n.source_person_id,
    coalesce(t.first_name, '') AS first_name, coalesce(t.family_name, '') AS family_name,
    coalesce(nullif(concat_ws(' ', t.first_name, t.family_name), ''), name_initial, 'Unknown Player') AS display_name,
    name_initial, player_slug, position_code, player_status_comment, jersey_number, t.minutes_raw,
    m.minutes_played_seconds, n.field_goals_made, n.field_goals_attempted, n.field_goals_percentage,
    n.three_pointers_made, n.three_pointers_attempted, n.three_pointers_percentage,
    n.free_throws_made, n.free_throws_attempted, n.free_throws_percentage,
    n.rebounds_offensive, n.rebounds_defensive, n.rebounds_total, n.assists, n.steals, n.blocks, n.turnovers,
    n.fouls_personal, n.points, coalesce(n.plus_minus_points, 0) AS plus_minus_points
FROM trimmed_rows t
JOIN numbers n USING (line_id, row_key)
JOIN minutes_to_seconds m ON m.minutes_raw = coalesce(t.minutes_raw, '')
ANTI JOIN unreadable_numbers USING (line_id, row_key)
WHERE t.source_game_id IS NOT NULL
