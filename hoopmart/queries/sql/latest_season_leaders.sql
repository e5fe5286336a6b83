-- uses: season_leaders
SELECT * FROM season_leaders
WHERE season_label = (SELECT max(season_label) FROM dim_game WHERE regexp_matches(season_label, '[^\s\v\x85\pZ]'))
