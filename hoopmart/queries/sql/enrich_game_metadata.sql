-- uses: clean_box_scores, read_season_files
SELECT source_game_id, source_team_id,
    coalesce(
        MAP {'Regular Season': 'regular_season', 'Playoffs': 'playoffs', 'Pre Season': 'preseason',
             'All Star': 'all_star', 'PlayIn': 'play_in'}[season_type],
        MAP {'001': 'preseason', '002': 'regular_season', '003': 'all_star', '004': 'playoffs',
             '005': 'play_in'}[left(source_game_id, 3)],
        'unknown'
    ) AS game_type,
    coalesce(l.season_label, '') AS season_label,
    CASE WHEN regexp_full_match(l.game_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(l.game_date AS DATE) END AS game_date,
    coalesce(trim(regexp_replace(matchup, '[\s\v\x85\pZ]+', ' ', 'g')), '') AS matchup_label,
    CASE WHEN contains(matchup, 'vs.') THEN 'home' WHEN contains(matchup, '@') THEN 'away' ELSE '' END AS home_away,
    coalesce(team_id = source_team_id, false) AS metadata_exact
FROM (SELECT DISTINCT source_game_id, source_team_id FROM clean_box_scores)
LEFT JOIN read_season_files l ON game_id = source_game_id
QUALIFY row_number() OVER (PARTITION BY source_game_id, source_team_id ORDER BY metadata_exact DESC, file_id, row_pos) = 1
