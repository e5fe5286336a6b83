-- The documents with their nested members as columns.
SELECT * EXCLUDE (team, player, stats), unnest(team), unnest(player), unnest(stats) FROM player_game_docs
