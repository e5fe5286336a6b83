-- uses: game_meetings
SELECT season_label, coalesce(game_type, 'unknown') AS game_type, source_team_id, opponent_team_id,
    count(*) FILTER (score > opponent_score) AS wins, count(*) FILTER (score < opponent_score) AS losses,
    count(*) FILTER (score = opponent_score) AS draws, sum(score)::BIGINT AS points_for,
    sum(opponent_score)::BIGINT AS points_against
FROM game_meetings
WHERE has_season
GROUP BY ALL
