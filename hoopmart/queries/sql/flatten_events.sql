-- uses: typed_payloads
SELECT msg_offset, p['source_game_id'] AS source_game_id, p['source_team_id']::BIGINT AS source_team_id,
    p['team_city'] AS team_city, p['team_name'] AS team_name, p['team_tricode'] AS team_tricode,
    p['source_person_id']::BIGINT AS source_person_id, p['display_name'] AS display_name,
    p['season_label'] AS season_label, p['points']::INTEGER AS points, p['assists']::INTEGER AS assists,
    p['rebounds_total']::INTEGER AS rebounds_total, p['turnovers']::INTEGER AS turnovers,
    source_game_id || ':' || source_team_id AS game_team_key, source_team_id::VARCHAR AS team_key,
    source_person_id::VARCHAR AS player_key
FROM typed_payloads
