-- Each expected game, with whether it was downloaded and whether it ever failed.
-- uses: expected_game_ids, line_members
SELECT *,
    coalesce(game_id IN (SELECT (cells ->> '$.*')[1] FROM line_members WHERE field = 'gameId'), false) AS downloaded,
    game_id IN (SELECT regexp_replace(body, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FROM failed_game_lines) AS failed
FROM expected_game_ids
