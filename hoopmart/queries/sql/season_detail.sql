-- uses: seasons_overview, season_standings, season_leaders, playoff_series, infer_playoff_rounds
-- uses: playoff_winner, playoff_bracket
WITH records AS (
    SELECT season_label,
        list(struct_pack(source_team_id, name, wins, losses, points_for, points_against) ORDER BY standing) AS items
    FROM season_standings
    GROUP BY ALL
), leaders AS (
    SELECT season_label, category, list(struct_pack(player_name, team_tricode, total, per_game) ORDER BY leader_rank) AS items
    FROM season_leaders
    GROUP BY ALL
), series AS (
    SELECT season_label,
        list(
            struct_pack(round_num, series_key, team_one_id, team_two_id, team_one_wins, team_two_wins)
            ORDER BY round_num, latest_game_date NULLS LAST, series_key
        ) AS items
    FROM playoff_series JOIN infer_playoff_rounds USING (season_label, series_key)
    GROUP BY ALL
)
SELECT seasons_overview.*, coalesce(records.items, []) AS team_records, coalesce(scorers.items, []) AS top_scorers,
    coalesce(passers.items, []) AS top_assists, coalesce(rebounders.items, []) AS top_rebounds,
    coalesce(series.items, []) AS playoff_series, playoff_winner.source_team_id AS winner_team_id,
    season_label IN (SELECT season_label FROM playoff_bracket WHERE playoffs_complete) AS playoffs_complete
FROM seasons_overview
LEFT JOIN records USING (season_label)
LEFT JOIN (SELECT * FROM leaders WHERE category = 'points') scorers USING (season_label)
LEFT JOIN (SELECT * FROM leaders WHERE category = 'assists') passers USING (season_label)
LEFT JOIN (SELECT * FROM leaders WHERE category = 'rebounds') rebounders USING (season_label)
LEFT JOIN series USING (season_label)
LEFT JOIN playoff_winner USING (season_label)
