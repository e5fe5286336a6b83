-- Per flattened row, the numeric fields that are neither blank nor a finite number of their type.
-- uses: trimmed_rows
SELECT line_id, row_key, list(field ORDER BY field) AS bad_fields
FROM trimmed_rows
UNPIVOT (cell FOR field IN (
    COLUMNS('(team|person)_id|_made|_attempted|_percentage|rebounds_|assists|steals|blocks|turnovers|fouls_|points')
))
WHERE NOT coalesce(
    regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND CASE
        WHEN field LIKE '%\_id' ESCAPE '\' THEN abs(TRY_CAST(cell AS DOUBLE)) < pow(2, 63)
        WHEN field LIKE '%percentage' OR field = 'plus_minus_points' THEN isfinite(TRY_CAST(cell AS DOUBLE))
        ELSE trunc(TRY_CAST(cell AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
    END,
    false
)
GROUP BY line_id, row_key
