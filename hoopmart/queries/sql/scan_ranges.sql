-- The watermarks, and the first season that each incremental mode scans.
SELECT unnest(['date', 'id']) AS incremental_mode, max(source_game_id) AS latest_game_id, max(game_date) AS watermark_date,
    least(2026, greatest(2024, unnest([
        year(max(game_date)), 2000 + TRY_CAST(regexp_extract(max(source_game_id), '^...([0-9]{2})', 1) AS INTEGER)
    ])))::INTEGER AS scan_start_year
FROM dim_game
