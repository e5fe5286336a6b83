-- uses: fingerprinted_rows
SELECT start_event::BIGINT AS start_event, count(number) AS sent, start_event + count(number) AS last_event_number,
    arg_min(source_game_id || ':' || source_team_id || ':' || source_person_id, number) AS first_record,
    arg_max(source_game_id || ':' || source_team_id || ':' || source_person_id, number) AS last_record,
    coalesce(sum(points), 0)::BIGINT AS total_points
FROM (VALUES (0), (100), (10100)) runs(start_event)
LEFT JOIN fingerprinted_rows ON start_event = CASE WHEN number <= 100 THEN 0 WHEN number <= 10100 THEN 100 ELSE 10100 END
GROUP BY start_event
