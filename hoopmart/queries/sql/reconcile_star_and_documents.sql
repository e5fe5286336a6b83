-- uses: document_lines
WITH star AS (
    SELECT source_game_id, source_team_id, source_person_id, points,
        [*COLUMNS('_seconds|_made|_attempted|rebounds_|assists|steals|blocks|turnovers|fouls_|^points')]::VARCHAR AS counts
    FROM fact_player_game_stats
), documents AS (
    SELECT source_game_id, source_team_id, source_person_id, points,
        [*COLUMNS('_seconds|_made|_attempted|rebounds_|assists|steals|blocks|turnovers|fouls_|^points')]::VARCHAR AS counts
    FROM document_lines
    WHERE source_game_id IS NOT NULL AND source_team_id IS NOT NULL AND source_person_id IS NOT NULL
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY source_game_id, source_team_id, source_person_id)
), games AS (
    SELECT source_game_id, count(*) FILTER (s.counts = d.counts) AS equal_lines,
        count(*) FILTER (s.counts <> d.counts) AS different_lines, count(*) FILTER (d.counts IS NULL) AS star_only,
        count(*) FILTER (s.counts IS NULL) AS document_only,
        sum(coalesce(s.points, 0) - coalesce(d.points, 0))::BIGINT AS points_gap
    FROM star s FULL JOIN documents d USING (source_game_id, source_team_id, source_person_id)
    GROUP BY ALL
)
SELECT source_game_id,
    CASE 0
        WHEN equal_lines + different_lines + document_only THEN 'not_in_documents'
        WHEN equal_lines + different_lines + star_only THEN 'not_in_star'
        WHEN different_lines + star_only + document_only THEN 'in_sync'
        ELSE 'drifted'
    END AS status,
    * EXCLUDE (source_game_id)
FROM games
