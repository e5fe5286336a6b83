-- uses: file_records
WITH labelled AS (
    SELECT *, unnest(['star', 'document', 'graph']) AS layout, unnest([game_label, season_label, game_label]) AS shown
    FROM (
        SELECT *, first(season_label) OVER (PARTITION BY source_game_id ORDER BY line_id DESC, row_key DESC) AS game_label
        FROM file_records
    )
)
SELECT *, round(10 * total_points / games) / 10 AS ppg
FROM (
    SELECT layout, source_team_id, shown AS season_label, count(DISTINCT source_game_id) AS games,
        count(DISTINCT source_person_id) AS players, sum(points)::BIGINT AS total_points
    FROM labelled
    WHERE is_last AND shown <> ''
    GROUP BY ALL
)
