-- uses: game_meetings
WITH RECURSIVE played AS (
    SELECT season_label, source_team_id, opponent_team_id, score - opponent_score AS margin
    FROM game_meetings
    WHERE game_type = 'regular_season' AND has_season AND opponents = 1
), ratings(iteration, season, team, games, avg_margin, rating) AS (
    SELECT DISTINCT 0, season_label, source_team_id, 0::BIGINT, 0::DOUBLE, 100::DOUBLE FROM played
    UNION ALL
    SELECT own.iteration + 1, own.season, own.team, count(*), avg(margin), own.rating / 2 + avg(margin + other.rating) / 2
    FROM played
    JOIN ratings own ON own.season = season_label AND own.team = source_team_id
    JOIN ratings other ON other.season = season_label AND other.team = opponent_team_id
    WHERE own.iteration < 20
    GROUP BY own.iteration, own.season, own.team, own.rating
)
SELECT season AS season_label, team AS source_team_id, games, avg_margin, rating FROM ratings WHERE iteration = 20
