-- Each object payload as a map of the members that have their field's type.
-- uses: event_objects, payload_members
SELECT msg_offset, p
FROM event_objects
LEFT JOIN (SELECT msg_offset, map_from_entries(list((field, cell))) AS p FROM payload_members WHERE fits GROUP BY ALL)
    USING (msg_offset)
WHERE json_type(event, '$.payload') = 'OBJECT'
