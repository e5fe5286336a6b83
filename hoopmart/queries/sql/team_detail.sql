-- uses: named_teams, title_seasons, team_top_players, team_seasons
WITH teams AS (
    SELECT source_team_id, tricode, name AS full_name, count(DISTINCT source_game_id) AS games_count,
        count(DISTINCT source_person_id) AS players_count,
        coalesce(sum(points), 0)::BIGINT AS total_points, coalesce(sum(assists), 0)::BIGINT AS total_assists,
        coalesce(sum(rebounds_total), 0)::BIGINT AS total_rebounds
    FROM named_teams LEFT JOIN fact_player_game_stats USING (source_team_id)
    GROUP BY ALL
), won AS (
    SELECT source_team_id, list(season_label ORDER BY season_label DESC) AS items FROM title_seasons GROUP BY ALL
), best AS (
    SELECT source_team_id,
        list(struct_pack(player_name, games, total_points, ppg, total_assists, apg, total_rebounds, rpg) ORDER BY player_rank)
            AS items
    FROM team_top_players GROUP BY ALL
), years AS (
    SELECT source_team_id, list(struct_pack(season_label, games, total_points, ppg) ORDER BY season_label DESC) AS items
    FROM team_seasons GROUP BY ALL
)
SELECT teams.*, round(10 * total_points / greatest(games_count, 1)) / 10 AS ppg,
    round(10 * total_assists / greatest(games_count, 1)) / 10 AS apg,
    round(10 * total_rebounds / greatest(games_count, 1)) / 10 AS rpg, coalesce(len(won.items), 0) AS titles,
    coalesce(won.items, []) AS title_seasons, coalesce(best.items, []) AS top_players, coalesce(years.items, []) AS seasons
FROM teams LEFT JOIN won USING (source_team_id) LEFT JOIN best USING (source_team_id) LEFT JOIN years USING (source_team_id)
