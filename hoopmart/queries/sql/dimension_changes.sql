-- uses: upsert_game_dimension, upsert_player_dimension, upsert_team_dimension
WITH versions AS (
    SELECT 'dim_game' AS table_name, n.source_game_id AS row_id, action, to_json(o) AS earlier, to_json(n) AS later
    FROM upsert_game_dimension n LEFT JOIN dim_game o ON n.source_game_id = o.source_game_id
    UNION ALL
    SELECT 'dim_player', n.source_person_id::VARCHAR, action, to_json(o), to_json(n)
    FROM upsert_player_dimension n LEFT JOIN dim_player o ON n.source_person_id = o.source_person_id
    UNION ALL
    SELECT 'dim_team', n.source_team_id::VARCHAR, action, to_json(o), to_json(n)
    FROM upsert_team_dimension n LEFT JOIN dim_team o ON n.source_team_id = o.source_team_id
)
SELECT table_name, row_id, action AS change,
    if(action = 'inserted', [],
        list_sort(list_filter(json_keys(earlier), lambda name: (earlier ->> name) IS DISTINCT FROM (later ->> name)))
    ) AS changed_columns
FROM versions
WHERE action = 'inserted' OR len(changed_columns) > 0
