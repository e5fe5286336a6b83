-- uses: file_records
SELECT 'Player' AS node_label, source_person_id::VARCHAR AS node_id, last(display_name ORDER BY number) AS name,
    last(jersey_number ORDER BY number) AS detail
FROM file_records GROUP BY source_person_id
UNION ALL
SELECT 'Team', source_team_id::VARCHAR, last(team_name ORDER BY number), last(team_tricode ORDER BY number)
FROM file_records GROUP BY source_team_id
UNION ALL
SELECT 'Game', source_game_id, last(matchup_label ORDER BY number), last(season_label ORDER BY number)
FROM file_records GROUP BY source_game_id
UNION ALL
SELECT DISTINCT 'Date', strftime(game_date, '%Y%m%d'), game_date::VARCHAR, dayname(game_date)
FROM file_records WHERE game_date IS NOT NULL
UNION ALL
SELECT 'Position', code,
    CASE WHEN code = 'G' THEN 'Backcourt' WHEN code IN ('F', 'C') THEN 'Frontcourt'
         WHEN code IN ('G-F', 'F-C') THEN 'Hybrid' WHEN code = '' THEN 'Unknown' END,
    NULL
FROM (SELECT coalesce(position_code, '') AS code FROM file_records UNION SELECT unnest(['G', 'F', 'C', 'G-F', 'F-C', '']))
