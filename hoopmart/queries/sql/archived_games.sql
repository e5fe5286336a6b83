-- What a bulk download makes of each listed game, apart from the text of its line.
-- uses: download_states, flatten_box_scores, line_members
WITH payloads AS (
    SELECT line_id, arg_min_null(source_game_id, row_key) AS game_id, count(*) AS player_rows
    FROM flatten_box_scores
    GROUP BY line_id
    QUALIFY line_id = max(line_id) OVER (PARTITION BY game_id)
),
lacking AS (
    SELECT line_id, list_sort(list_filter([
        'gameId', 'teamId', 'teamCity', 'teamName', 'teamTricode', 'teamSlug', 'personId', 'firstName', 'familyName',
        'nameI', 'playerSlug', 'position', 'comment', 'jerseyNum', 'minutes', 'fieldGoalsMade', 'fieldGoalsAttempted',
        'fieldGoalsPercentage', 'threePointersMade', 'threePointersAttempted', 'threePointersPercentage',
        'freeThrowsMade', 'freeThrowsAttempted', 'freeThrowsPercentage', 'reboundsOffensive', 'reboundsDefensive',
        'reboundsTotal', 'assists', 'steals', 'blocks', 'turnovers', 'foulsPersonal', 'points', 'plusMinusPoints'
    ], lambda name: name NOT IN present)) AS filled_fields
    FROM (SELECT line_id, list(field) AS present FROM line_members GROUP BY line_id)
)
SELECT game_id, if(line_id IS NULL, 'failed', 'written') AS status, failed AS failed_before, line_id, player_rows, filled_fields
FROM (SELECT DISTINCT game_id, failed FROM download_states WHERE left(season_label, 4)::INTEGER BETWEEN 2000 AND 2025)
LEFT JOIN payloads USING (game_id)
LEFT JOIN lacking USING (line_id)
