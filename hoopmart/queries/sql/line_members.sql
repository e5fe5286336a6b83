-- Each member of each box-score line that is a whole JSON object with an object as gameId.
SELECT line_id, source_file, member.key AS field, member.value AS cells
FROM (
    SELECT line_id, source_file, unnest(map_entries(body::JSON::MAP(VARCHAR, JSON))) AS member
    FROM box_score_lines
    WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.gameId') = 'OBJECT' END
)
