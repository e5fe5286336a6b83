-- uses: line_cells
SELECT line_id, row_key,
    c['gameId'] AS source_game_id, c['teamId'] AS source_team_id, c['teamCity'] AS team_city,
    c['teamName'] AS team_name, c['teamTricode'] AS team_tricode, c['teamSlug'] AS team_slug,
    c['personId'] AS source_person_id, c['firstName'] AS first_name, c['familyName'] AS family_name,
    c['nameI'] AS name_initial, c['playerSlug'] AS player_slug, c['position'] AS position_code,
    c['comment'] AS player_status_comment, c['jerseyNum'] AS jersey_number, c['minutes'] AS minutes_raw,
    c['fieldGoalsMade'] AS field_goals_made, c['fieldGoalsAttempted'] AS field_goals_attempted,
    c['fieldGoalsPercentage'] AS field_goals_percentage,
    c['threePointersMade'] AS three_pointers_made, c['threePointersAttempted'] AS three_pointers_attempted,
    c['threePointersPercentage'] AS three_pointers_percentage,
    c['freeThrowsMade'] AS free_throws_made, c['freeThrowsAttempted'] AS free_throws_attempted,
    c['freeThrowsPercentage'] AS free_throws_percentage,
    c['reboundsOffensive'] AS rebounds_offensive, c['reboundsDefensive'] AS rebounds_defensive,
    c['reboundsTotal'] AS rebounds_total, c['assists'] AS assists, c['steals'] AS steals, c['blocks'] AS blocks,
    c['turnovers'] AS turnovers, c['foulsPersonal'] AS fouls_personal, c['points'] AS points,
    c['plusMinusPoints'] AS plus_minus_points
FROM (SELECT line_id, row_key, map_from_entries(list((field, cell))) AS c FROM line_cells GROUP BY line_id, row_key)
