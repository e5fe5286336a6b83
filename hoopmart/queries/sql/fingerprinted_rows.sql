-- The cleaned rows with their hash, their number in the input, and whether they are the last of their key.
-- uses: clean_box_scores
SELECT *,
    sha256(format(
        '{{"assists":{},"minutes_played_seconds":{},"player_status_comment":{},"points":{},"rebounds_total":{},'
            || '"source_game_id":{},"source_person_id":{},"source_team_id":{}}}',
        assists, minutes_played_seconds, coalesce(quoted[1], 'null'), points, rebounds_total,
        quoted[2], source_person_id, source_team_id
    )) AS source_row_hash,
    row_number() OVER (ORDER BY line_id, row_key) AS number,
    row_number() OVER (PARTITION BY source_game_id, source_team_id, source_person_id ORDER BY line_id DESC, row_key DESC) = 1 AS is_last
FROM (
    SELECT *, list_transform([player_status_comment, source_game_id], lambda content: '"' || array_to_string(
        list_transform(regexp_extract_all(content, '(?s).'), lambda c: CASE
            WHEN c IN ('"', '\') THEN '\' || c
            WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[unicode(c) - 7]
            WHEN unicode(c) BETWEEN 32 AND 126 THEN c
            WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
            ELSE printf('\u%04x\u%04x', 55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024)
        END), '') || '"') AS quoted
    FROM clean_box_scores
)
