-- The text of each field in each row of each line.
-- uses: line_members
SELECT line_id, source_file, TRY_CAST(written_key AS INTEGER) AS row_key, field,
    CASE WHEN json_type(cells) = 'OBJECT' THEN cells ->> ('$."' || written_key || '"') ELSE cells ->> '$' END AS cell
FROM line_members
JOIN (SELECT line_id, unnest(json_keys(cells)) AS written_key FROM line_members WHERE field = 'gameId') USING (line_id)
WHERE regexp_full_match(written_key, '[0-9]+') AND TRY_CAST(written_key AS INTEGER) IS NOT NULL
QUALIFY length(written_key) = min(length(written_key)) OVER (PARTITION BY line_id, row_key)
