-- uses: dashboard_state
SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY total DESC, coalesce(display_name, ''), source_person_id))::INTEGER
        AS leader_rank,
    source_person_id, display_name, team_tricode, total
FROM (
    SELECT *, unnest(['points', 'assists', 'rebounds']) AS category, unnest([total_points, total_assists, total_rebounds]) AS total
    FROM (SELECT * RENAME (entity_id AS source_person_id, name AS display_name) FROM dashboard_state)
    WHERE entity = 'player'
)
WHERE regexp_replace(team_tricode, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') IN (SELECT team_tricode FROM team_conferences)
QUALIFY leader_rank <= 5
