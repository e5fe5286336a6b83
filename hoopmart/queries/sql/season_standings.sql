-- uses: game_meetings, named_teams
SELECT season_label, source_team_id,
    (row_number() OVER (PARTITION BY season_label ORDER BY wins DESC, losses, points_for DESC, name, source_team_id))::INTEGER
        AS standing,
    tricode, name, wins, losses, wins || '-' || losses AS record, points_for, points_against
FROM (
    SELECT season_label, source_team_id, count(*) FILTER (score > opponent_score) AS wins,
        count(*) FILTER (score < opponent_score) AS losses, round(100 * sum(score) / count(*)) / 100 AS points_for,
        round(100 * sum(opponent_score) / count(*)) / 100 AS points_against
    FROM game_meetings
    WHERE game_type = 'regular_season' AND has_season AND opponents = 1
    GROUP BY ALL
)
JOIN named_teams USING (source_team_id)
