-- uses: record_fields
WITH required AS (
    SELECT ['source_game_id', 'team', 'player', 'stats', 'team.source_team_id', 'team.team_name', 'team.team_tricode',
            'player.source_person_id', 'player.display_name'] || list('stats.' || field) AS paths
    FROM record_fields
    WHERE kind IN ('int', 'double') AND NOT nullable
)
SELECT doc_id, path, (count(*) OVER (PARTITION BY doc_id))::INTEGER AS violations
FROM (SELECT doc_id, to_json(d) AS content, unnest((SELECT paths FROM required)) AS path FROM player_game_docs d)
WHERE (content ->> ('$.' || path)) IS NULL
    AND (NOT contains(path, '.') OR (content ->> ('$.' || split_part(path, '.', 1))) IS NOT NULL)
