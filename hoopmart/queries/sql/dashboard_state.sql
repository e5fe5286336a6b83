WITH messages AS (
    SELECT msg_offset, topic = 'TEAM_STREAM_TOTALS' AS is_team, if(is_team, 'SOURCE_TEAM_ID', 'SOURCE_PERSON_ID') AS id_member,
        CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS content
    FROM totals_changelog
    WHERE topic IN ('TEAM_STREAM_TOTALS', 'PLAYER_STREAM_TOTALS')
), updates AS (
    SELECT *, if(list_contains(json_keys(content), id_member), content, json_extract(content, '$.ROW')) AS u FROM messages
)
SELECT if(is_team, 'team', 'player') AS entity, (u ->> id_member)::BIGINT AS entity_id,
    u ->> if(is_team, 'TEAM_NAME', 'DISPLAY_NAME') AS name, u ->> 'TEAM_TRICODE' AS team_tricode,
    if(is_team, u ->> 'TEAM_CITY', NULL) AS team_city,
    if(is_team, coalesce((u ->> 'GAMES_SEEN')::BIGINT, 0), NULL) AS games_seen,
    if(is_team, NULL, coalesce((u ->> 'PLAYER_ROWS_SEEN')::BIGINT, 0)) AS player_rows_seen,
    coalesce((u ->> 'TOTAL_POINTS')::BIGINT, 0) AS total_points, coalesce((u ->> 'TOTAL_ASSISTS')::BIGINT, 0) AS total_assists,
    coalesce((u ->> 'TOTAL_REBOUNDS')::BIGINT, 0) AS total_rebounds,
    if(is_team, coalesce((u ->> 'TOTAL_TURNOVERS')::BIGINT, 0), NULL) AS total_turnovers
FROM updates
WHERE regexp_full_match(u ->> id_member, '[+-]?[0-9]+')
QUALIFY row_number() OVER (PARTITION BY entity, entity_id ORDER BY msg_offset DESC) = 1
