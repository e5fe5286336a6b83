-- uses: season_standings, playoff_series
SELECT season_label, source_team_id, conference,
    (row_number() OVER (PARTITION BY season_label, conference ORDER BY standing))::INTEGER AS conference_rank,
    tricode, name, wins, losses, points_for, points_against,
    EXISTS (
        SELECT 1 FROM playoff_series p JOIN dim_team t ON t.source_team_id IN (team_one_id, team_two_id)
        WHERE p.season_label = s.season_label AND t.team_tricode = s.tricode
    ) AS in_playoffs
FROM season_standings s JOIN team_conferences ON team_tricode = tricode
