-- uses: clean_box_scores, event_records, document_lines
SELECT source, source_game_id, source_team_id, source_person_id, count(*) AS copies,
    count(DISTINCT (points, assists, rebounds_total)) AS versions
FROM (
    SELECT 'lines' AS source, COLUMNS('^source_.*_id$'), points, assists, rebounds_total FROM clean_box_scores
    UNION ALL BY NAME
    SELECT 'events' AS source, COLUMNS('^source_.*_id$'), points, assists, rebounds_total FROM event_records
    UNION ALL BY NAME
    SELECT 'documents' AS source, COLUMNS('^source_.*_id$'), points, assists, rebounds_total FROM document_lines
    UNION ALL BY NAME
    SELECT 'facts' AS source, COLUMNS('^source_.*_id$'), points, assists, rebounds_total FROM fact_player_game_stats
)
WHERE source_game_id IS NOT NULL AND source_team_id IS NOT NULL AND source_person_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
