-- uses: validate_events, event_records
WITH runs(run_number, most) AS (VALUES (1, 100), (2, 10000), (3, NULL), (4, NULL)),
taken AS (
    SELECT msg_offset, verdict, CASE WHEN place <= 100 THEN 1 WHEN place <= 10100 THEN 2 ELSE 3 END AS taken_in
    FROM (SELECT *, row_number() OVER (ORDER BY msg_offset) AS place FROM validate_events)
),
so_far AS (SELECT run_number, event_records.* FROM event_records JOIN taken USING (msg_offset) JOIN runs ON taken_in <= run_number),
facts AS (
    SELECT run_number, points
    FROM (FROM so_far UNION ALL BY NAME FROM fact_player_game_stats, runs)
    QUALIFY row_number() OVER (
        PARTITION BY run_number, source_game_id, source_team_id, source_person_id ORDER BY msg_offset DESC NULLS LAST
    ) = 1
),
games AS (SELECT run_number, source_game_id FROM so_far UNION SELECT run_number, source_game_id FROM dim_game, runs),
players AS (SELECT run_number, source_person_id FROM so_far UNION SELECT run_number, source_person_id FROM dim_player, runs)
SELECT run_number, if(count(msg_offset) = most, 'limit', 'idle') AS stop_reason, count(msg_offset) AS consumed,
    count(*) FILTER (verdict = 'valid') AS loaded, count(*) FILTER (verdict <> 'valid') AS invalid,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    (SELECT count(*) FROM games WHERE games.run_number = runs.run_number) AS stored_games,
    (SELECT count(*) FROM players WHERE players.run_number = runs.run_number) AS stored_players,
    (SELECT count(*) FROM facts WHERE facts.run_number = runs.run_number) AS stored_facts,
    (SELECT coalesce(sum(points), 0)::BIGINT FROM facts WHERE facts.run_number = runs.run_number) AS stored_points
FROM runs LEFT JOIN taken ON taken_in = run_number
GROUP BY run_number, most
