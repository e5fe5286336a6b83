SELECT DISTINCT strftime(game_date, '%Y%m%d')::INTEGER AS date_key, game_date AS full_date,
    day(game_date)::INTEGER AS day_of_month, month(game_date)::INTEGER AS month_num, monthname(game_date) AS month_name,
    quarter(game_date)::INTEGER AS quarter_num, year(game_date)::INTEGER AS year_num,
    isodow(game_date)::INTEGER AS day_of_week_num, dayname(game_date) AS day_of_week_name, isodow(game_date) > 5 AS is_weekend
FROM dim_game
WHERE game_date IS NOT NULL
