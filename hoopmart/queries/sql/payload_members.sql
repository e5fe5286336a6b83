-- Each member of each object payload, with whether it is a record field and its value has that field's type.
-- uses: event_objects, record_fields
SELECT msg_offset, member.key AS field, member.value ->> '$' AS cell, kind, nullable, omissible,
    coalesce(CASE kind
        WHEN 'text' THEN json_type(member.value) = 'VARCHAR'
        WHEN 'double' THEN json_type(member.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN 'int' THEN json_type(member.value) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(cell AS INTEGER) IS NOT NULL
        WHEN 'bigint' THEN json_type(member.value) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(cell AS BIGINT) IS NOT NULL
    END, false) AS fits
FROM (
    SELECT msg_offset, unnest(map_entries((event -> 'payload')::MAP(VARCHAR, JSON))) AS member
    FROM event_objects
    WHERE json_type(event, '$.payload') = 'OBJECT'
)
LEFT JOIN record_fields ON record_fields.field = member.key
