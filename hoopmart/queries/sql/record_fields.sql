-- The 42 fields of a record: their kind, whether they may be null, and whether an event may leave them out.
SELECT unnest(names) AS field, kind, nullable, omissible
FROM (VALUES
    (['source_game_id', 'team_city', 'team_name', 'team_tricode', 'team_slug', 'first_name', 'family_name', 'display_name'],
        'text', false, false),
    (['source_team_id', 'source_person_id'], 'bigint', false, false),
    (['name_initial', 'player_slug', 'position_code', 'player_status_comment', 'jersey_number', 'minutes_raw'],
        'text', true, false),
    (['minutes_played_seconds', 'field_goals_made', 'field_goals_attempted', 'three_pointers_made',
      'three_pointers_attempted', 'free_throws_made', 'free_throws_attempted', 'rebounds_offensive', 'rebounds_defensive',
      'rebounds_total', 'assists', 'steals', 'blocks', 'turnovers', 'fouls_personal', 'points'], 'int', false, false),
    (['field_goals_percentage', 'three_pointers_percentage', 'free_throws_percentage'], 'double', true, false),
    (['plus_minus_points'], 'double', false, false),
    (['game_type', 'season_label', 'game_date', 'matchup_label', 'home_away', 'source_row_hash'], 'text', true, true)
) kinds(names, kind, nullable, omissible)
