-- What the live estimates of each team's games and players approximate.
-- uses: flatten_events
SELECT source_team_id, count(*) AS messages, count(DISTINCT source_game_id) AS games,
    count(DISTINCT source_person_id) AS players
FROM flatten_events
WHERE source_team_id IS NOT NULL
GROUP BY ALL
