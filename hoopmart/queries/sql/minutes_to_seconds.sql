-- uses: trimmed_rows
WITH written AS (
    SELECT coalesce(minutes_raw, '') AS raw, replace(raw, '-', '') AS bare,
        regexp_extract(bare, '[0-9]+:[0-9]{1,2}') AS clock, count(*) AS source_rows
    FROM trimmed_rows
    GROUP BY ALL
)
SELECT raw AS minutes_raw,
    CASE
        WHEN clock <> '' THEN split_part(clock, ':', 1)::INTEGER * 60 + split_part(clock, ':', 2)::INTEGER
        WHEN regexp_full_match(bare, '[0-9]+') THEN bare::INTEGER * 60
        ELSE 0
    END AS minutes_played_seconds,
    CASE
        WHEN raw = '' THEN 'blank'
        WHEN raw = clock THEN 'clock'
        WHEN clock <> '' THEN 'repaired'
        WHEN regexp_full_match(bare, '[0-9]+') THEN 'minutes_only'
        ELSE 'invalid'
    END AS outcome,
    source_rows
FROM written
