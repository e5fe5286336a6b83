-- uses: document_lines
WITH keyed AS (
    SELECT * FROM document_lines
    WHERE source_game_id IS NOT NULL AND source_team_id IS NOT NULL AND source_person_id IS NOT NULL
), games AS (
    SELECT source_game_id, arg_max(season_label, doc_id) AS season
    FROM keyed
    GROUP BY source_game_id
    HAVING arg_max(game_type, doc_id) = 'regular_season' AND count(DISTINCT source_team_id) = 2
), teams AS (
    SELECT source_team_id, team_tricode AS tricode,
        regexp_replace(coalesce(team_city, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS city,
        regexp_replace(coalesce(team_name, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS nickname,
        if(contains(lower(nickname), lower(city)), nickname, rtrim(city || ' ' || nickname)) AS name
    FROM keyed
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY source_team_id)
), sides AS (
    SELECT season, source_team_id, sum(coalesce(points, 0)) AS score,
        sum(sum(coalesce(points, 0))) OVER (PARTITION BY source_game_id) - sum(coalesce(points, 0)) AS conceded
    FROM keyed JOIN games USING (source_game_id)
    WHERE regexp_matches(season, '[^\s\v\x85\pZ]')
        AND doc_id IN (SELECT max(doc_id) FROM keyed GROUP BY source_game_id, source_team_id, source_person_id)
    GROUP BY season, source_game_id, source_team_id
), records AS (
    SELECT season, source_team_id, count(*) FILTER (score > conceded) AS wins,
        count(*) FILTER (score < conceded) AS losses, round(100 * sum(score) / count(*)) / 100 AS points_for,
        round(100 * sum(conceded) / count(*)) / 100 AS points_against
    FROM sides
    GROUP BY ALL
)
SELECT season AS season_label, source_team_id,
    (row_number() OVER (PARTITION BY season ORDER BY wins DESC, losses, points_for DESC, name, source_team_id))::INTEGER
        AS standing,
    tricode, name, wins, losses, wins || '-' || losses AS record, points_for, points_against
FROM records JOIN teams USING (source_team_id)
