-- uses: clean_box_scores
SELECT source_team_id, team_city, team_name, team_tricode, team_slug,
    if(source_team_id IN (SELECT source_team_id FROM dim_team), 'updated', 'inserted') AS action
FROM clean_box_scores
QUALIFY row_number() OVER (PARTITION BY source_team_id ORDER BY line_id DESC, row_key DESC) = 1
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM dim_team ANTI JOIN clean_box_scores USING (source_team_id)
