-- uses: dashboard_state
WITH teams AS (
    SELECT *, regexp_replace(team_tricode, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code,
        regexp_replace(coalesce(team_city, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS city,
        regexp_replace(coalesce(team_name, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS nickname,
        CASE WHEN nickname = '' THEN city WHEN contains(lower(nickname), lower(city)) THEN nickname ELSE city || ' ' || nickname END AS full_name,
        if(games_seen = 0, 0, round(100 * total_points / games_seen) / 100) AS points_per_game
    FROM (SELECT * RENAME (entity_id AS source_team_id, name AS team_name) FROM dashboard_state WHERE entity = 'team')
)
SELECT source_team_id,
    (row_number() OVER (ORDER BY total_points DESC, points_per_game DESC, full_name, source_team_id))::INTEGER AS board_rank,
    code AS team_tricode, full_name AS team_name, games_seen, total_points, points_per_game, total_assists,
    total_rebounds, total_turnovers
FROM teams
WHERE code IN (SELECT team_tricode FROM team_conferences)
