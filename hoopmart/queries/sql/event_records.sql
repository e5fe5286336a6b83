-- The records of the valid messages, with whether they are the last of their key.
-- uses: validate_events, typed_payloads, flatten_events
SELECT flatten_events.*,
    p['team_slug'] AS team_slug, p['first_name'] AS first_name, p['family_name'] AS family_name,
    p['name_initial'] AS name_initial, p['player_slug'] AS player_slug, p['jersey_number'] AS jersey_number,
    p['position_code'] AS position_code, p['player_status_comment'] AS player_status_comment,
    p['source_row_hash'] AS source_row_hash, p['game_type'] AS game_type, p['matchup_label'] AS matchup_label,
    p['home_away'] AS home_away, p['minutes_played_seconds']::INTEGER AS minutes_played_seconds,
    p['field_goals_made']::INTEGER AS field_goals_made, p['field_goals_attempted']::INTEGER AS field_goals_attempted,
    p['three_pointers_made']::INTEGER AS three_pointers_made,
    p['three_pointers_attempted']::INTEGER AS three_pointers_attempted,
    p['free_throws_made']::INTEGER AS free_throws_made, p['free_throws_attempted']::INTEGER AS free_throws_attempted,
    p['rebounds_offensive']::INTEGER AS rebounds_offensive, p['rebounds_defensive']::INTEGER AS rebounds_defensive,
    p['steals']::INTEGER AS steals, p['blocks']::INTEGER AS blocks, p['fouls_personal']::INTEGER AS fouls_personal,
    p['field_goals_percentage']::DOUBLE AS field_goals_percentage,
    p['three_pointers_percentage']::DOUBLE AS three_pointers_percentage,
    p['free_throws_percentage']::DOUBLE AS free_throws_percentage, p['plus_minus_points']::DOUBLE AS plus_minus_points,
    left(p['game_date'], 10)::DATE AS game_date,
    row_number() OVER (PARTITION BY source_game_id, source_team_id, source_person_id ORDER BY msg_offset DESC) = 1 AS is_last
FROM flatten_events JOIN typed_payloads USING (msg_offset) JOIN validate_events USING (msg_offset)
WHERE verdict = 'valid'
