-- uses: listing_files
WITH preferred AS (
    SELECT * FROM listing_files
    QUALIFY row_number() OVER (
        PARTITION BY folder, season_label, season_type ORDER BY list_position(['.json', '.jsonl', '_columnar.json'], file_form)
    ) = 1
), texts AS (
    SELECT * EXCLUDE (body), unnest(if(file_form = '.jsonl', string_split(body, chr(10)), [body])) AS content FROM preferred
), ids AS (
    SELECT folder, season_label, season_type,
        unnest(CASE
            WHEN NOT json_valid(content) THEN []
            WHEN json_type(content) = 'ARRAY' AND file_form <> '.jsonl' THEN content ->> '$[*].GAME_ID'
            ELSE content ->> '$.GAME_ID.*'
        END) AS game_id,
        file_form
    FROM texts
)
SELECT DISTINCT * FROM ids WHERE game_id IS NOT NULL
