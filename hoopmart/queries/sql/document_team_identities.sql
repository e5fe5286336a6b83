-- uses: document_lines
SELECT source_team_id, coalesce(team_tricode, '') AS team_tricode, coalesce(team_city, '') AS team_city,
    coalesce(team_name, '') AS team_name, list_sort(list_distinct(list(year(game_date)::INTEGER))) AS years,
    count(DISTINCT source_game_id) AS games
FROM document_lines
WHERE game_type = 'regular_season' AND source_team_id IS NOT NULL
GROUP BY ALL
