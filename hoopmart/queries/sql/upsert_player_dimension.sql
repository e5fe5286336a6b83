-- uses: clean_box_scores
SELECT source_person_id, first_name, family_name, display_name, name_initial, player_slug,
    coalesce(position_code, '') AS primary_position, jersey_number,
    if(source_person_id IN (SELECT source_person_id FROM dim_player), 'updated', 'inserted') AS action
FROM clean_box_scores
QUALIFY row_number() OVER (PARTITION BY source_person_id ORDER BY line_id DESC, row_key DESC) = 1
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM dim_player ANTI JOIN clean_box_scores USING (source_person_id)
