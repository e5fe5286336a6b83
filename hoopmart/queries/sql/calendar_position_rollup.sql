SELECT coalesce(y, 0)::INTEGER AS year_num, coalesce(q, 0)::INTEGER AS quarter_num, coalesce(g, 'ALL') AS position_group,
    count(*) AS stat_lines, count(DISTINCT source_game_id) AS games, count(DISTINCT source_person_id) AS players,
    sum(points)::BIGINT AS total_points, sum(field_goals_made) / nullif(sum(field_goals_attempted), 0) AS field_goal_rate
FROM (
    SELECT *, year(game_date) AS y, quarter(game_date) AS q,
        CASE WHEN position_code = 'G' THEN 'Backcourt' WHEN position_code IN ('F', 'C') THEN 'Frontcourt'
             WHEN position_code IN ('G-F', 'F-C') THEN 'Hybrid' ELSE 'Unknown' END AS g
    FROM fact_player_game_stats JOIN dim_game USING (source_game_id)
    WHERE game_date IS NOT NULL
)
GROUP BY ROLLUP (y, q, g)
HAVING count(*) > 0
