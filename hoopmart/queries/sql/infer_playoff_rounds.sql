-- uses: playoff_games, playoff_series
WITH members AS (
    SELECT source_team_id AS id, conference FROM dim_team JOIN team_conferences USING (team_tricode)
    WHERE conference IN ('East', 'West')
), series AS (
    SELECT s.*, one.conference AS conference, one.conference <> two.conference AS crosses,
        row_number() OVER (ORDER BY latest_game_date NULLS LAST, series_key, season_label) AS recency
    FROM playoff_series s LEFT JOIN members one ON one.id = team_one_id LEFT JOIN members two ON two.id = team_two_id
), finals AS (
    SELECT * FROM series WHERE crosses AND season_label IN (SELECT season_label FROM series WHERE parsed_round IS NULL)
), starts AS (
    SELECT season_label, series_key, min(place) AS start
    FROM (
        SELECT *, row_number() OVER (ORDER BY game_date NULLS FIRST, source_game_id) AS place
        FROM playoff_games WHERE len(teams) = 2
    )
    GROUP BY ALL
), champions AS (
    SELECT season_label, unnest(arg_max([team_one_id, team_two_id], start)) AS team
    FROM finals JOIN starts USING (season_label, series_key)
    GROUP BY season_label
), unnumbered AS (
    SELECT * FROM series WHERE parsed_round IS NULL AND NOT crosses
), conference_finals AS (
    SELECT unnumbered.* FROM unnumbered JOIN champions USING (season_label)
    WHERE team IN (team_one_id, team_two_id)
    QUALIFY recency = max(recency) OVER (PARTITION BY season_label, team)
), semifinals AS (
    SELECT max(recency) AS recency
    FROM unnumbered
    JOIN (SELECT season_label, unnest([team_one_id, team_two_id]) AS team FROM conference_finals) USING (season_label)
    WHERE recency NOT IN (SELECT recency FROM conference_finals)
        AND (team = team_one_id AND team_one_wins > team_two_wins OR team = team_two_id AND team_two_wins > team_one_wins)
    GROUP BY season_label, team
), numbered AS (
    SELECT *, CASE
        WHEN recency IN (SELECT recency FROM finals) THEN 4
        WHEN recency IN (SELECT recency FROM conference_finals) THEN 3
        WHEN recency IN (SELECT recency FROM semifinals) THEN 2
        ELSE coalesce(parsed_round, 1)
    END AS round_num
    FROM series
)
SELECT season_label, series_key, round_num,
    ['First Round', 'Conference Semifinals', 'Conference Finals', 'Finals'][round_num] AS round_name,
    round_num IS DISTINCT FROM parsed_round AS inferred
FROM numbered
