-- Each team's tricode and full name.
SELECT source_team_id, team_tricode AS tricode,
    CASE WHEN nickname = '' THEN city WHEN contains(lower(nickname), lower(city)) THEN nickname ELSE city || ' ' || nickname END AS name
FROM (
    SELECT *, regexp_replace(team_city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS city,
        regexp_replace(team_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS nickname
    FROM dim_team
)
