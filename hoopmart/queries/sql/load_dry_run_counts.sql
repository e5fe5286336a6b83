-- The dry run without the time at which it was made.
-- uses: clean_box_scores
SELECT count(*) AS row_count, count(DISTINCT source_game_id) AS games, count(DISTINCT source_team_id) AS teams,
    count(DISTINCT source_person_id) AS players
FROM clean_box_scores
