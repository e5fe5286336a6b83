-- Each side of a game with each of its opponents, and how many opponents it has.
-- uses: game_sides
SELECT own.*, other.source_team_id AS opponent_team_id, other.score AS opponent_score,
    count(*) OVER (PARTITION BY own.source_game_id, own.source_team_id) AS opponents
FROM game_sides own
JOIN game_sides other ON own.source_game_id = other.source_game_id AND own.source_team_id <> other.source_team_id
