-- uses: listing_files
SELECT file_id, row_pos::INTEGER AS row_pos, season_label, season_type, item ->> 'GAME_ID' AS game_id,
    item ->> 'GAME_DATE' AS game_date,
    CASE WHEN regexp_full_match(item ->> 'TEAM_ID', '[+-]?[0-9]+') THEN TRY_CAST(item ->> 'TEAM_ID' AS BIGINT) END AS team_id,
    item ->> 'TEAM_ABBREVIATION' AS team_abbreviation, item ->> 'MATCHUP' AS matchup
FROM (
    SELECT * EXCLUDE (items), unnest(items) AS item, unnest(range(len(items))) AS row_pos
    FROM (
        SELECT file_id, season_label, season_type, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS items
        FROM listing_files
        WHERE file_form = '.json'
    )
)
WHERE json_type(item) = 'OBJECT'
