-- uses: player_season_totals, recurring_batch
SELECT season_label, source_person_id, source_team_id,
    CASE WHEN o.games_played IS NULL THEN 'inserted' WHEN n.games_played IS NULL THEN 'deleted' ELSE 'updated' END AS change,
    n.* EXCLUDE (season_label, source_person_id, source_team_id)
FROM recurring_batch n FULL JOIN player_season_totals o USING (season_label, source_person_id, source_team_id)
WHERE n IS DISTINCT FROM o
