-- Each layout's counters and holdings after consuming the topic, without the number of flushes.
-- uses: event_records
SELECT unnest(['star', 'document', 'graph']) AS layout, (SELECT count(*) FROM player_game_events) AS consumed,
    (SELECT count(*) FROM player_game_events) - count(*) AS invalid, count(*) AS accepted,
    count(*) FILTER (is_last) AS stat_lines, count(DISTINCT source_game_id) AS games,
    count(DISTINCT source_team_id) AS teams, count(DISTINCT source_person_id) AS players,
    coalesce(sum(points) FILTER (is_last), 0)::BIGINT AS total_points
FROM event_records
