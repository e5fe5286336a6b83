-- uses: playoff_series, infer_playoff_rounds
WITH placed AS (
    SELECT season_label, series_key,
        CASE WHEN round_num = 4 THEN 'finals' WHEN conference = 'West' THEN 'left' WHEN conference = 'East' THEN 'right' END AS side,
        CASE side WHEN 'finals' THEN 1 WHEN 'left' THEN round_num ELSE 4 - round_num END AS column_num,
        (row_number() OVER (PARTITION BY season_label, side, column_num ORDER BY series_key))::INTEGER AS slot,
        round_num, team_one_id, team_two_id, team_one_wins, team_two_wins
    FROM playoff_series
    JOIN infer_playoff_rounds USING (season_label, series_key)
    JOIN dim_team ON source_team_id = team_one_id
    LEFT JOIN team_conferences USING (team_tricode)
)
SELECT *, bool_or(side = 'finals' AND 4 IN (team_one_wins, team_two_wins)) OVER (PARTITION BY season_label) AS playoffs_complete
FROM placed
WHERE side <> 'finals' OR (side = 'finals' AND slot = 1)
