-- The files that are named like a listing, with their slice and form.
SELECT file_id, folder, body, parts.label AS season_label, replace(parts.kind, '_', ' ') AS season_type, parts.form AS file_form
FROM (
    SELECT *, regexp_extract(
        file_name,
        '^games_([0-9]{4}-[0-9]{2})_(Regular_Season|Playoffs|Pre_Season|All_Star|PlayIn)(\.json|\.jsonl|_columnar\.json)$',
        ['label', 'kind', 'form']
    ) AS parts
    FROM season_files
)
WHERE parts.label <> ''
