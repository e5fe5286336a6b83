-- uses: appearances
SELECT source_team_id,
    (row_number() OVER (PARTITION BY source_team_id ORDER BY sum(points) DESC, source_person_id))::INTEGER AS scorer_rank,
    source_person_id, display_name AS player_name, count(*) AS games_played, sum(points)::BIGINT AS total_points,
    round(100 * total_points / games_played) / 100 AS avg_points
FROM appearances
GROUP BY source_team_id, source_person_id, display_name
QUALIFY scorer_rank <= 10
