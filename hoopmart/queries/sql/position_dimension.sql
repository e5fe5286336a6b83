WITH seeds(position_code, position_group) AS (
    VALUES ('G', 'Backcourt'), ('F', 'Frontcourt'), ('C', 'Frontcourt'), ('G-F', 'Hybrid'), ('F-C', 'Hybrid'), ('', 'Unknown')
)
SELECT position_code, position_group, position_group IS NOT NULL AS seeded, coalesce(f.n, 0) AS fact_rows,
    coalesce(p.n, 0) AS players
FROM seeds
FULL JOIN (SELECT position_code, count(*) AS n FROM fact_player_game_stats GROUP BY ALL) f USING (position_code)
FULL JOIN (SELECT primary_position AS position_code, count(*) AS n FROM dim_player GROUP BY ALL) p USING (position_code)
WHERE position_code IS NOT NULL
