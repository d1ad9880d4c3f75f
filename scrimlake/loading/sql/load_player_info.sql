SELECT p.match_id, p.username, p.team_id::VARCHAR AS team_id, p.champ_name AS player_champ,
       if(o.seat IS NULL, 'Unknown', o.champ_name) AS opposing_champ, p.win, p.lane AS lane_played
FROM loaded_players p
LEFT JOIN seats o
  ON o.match_id = p.match_id AND o.puuid IS DISTINCT FROM p.puuid
 AND o.lane IS NOT DISTINCT FROM p.lane AND o.team_id IS DISTINCT FROM p.team_id
QUALIFY row_number() OVER (PARTITION BY p.match_id, p.username ORDER BY o.seat) = 1
