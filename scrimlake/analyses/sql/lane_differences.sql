SELECT p.player_champ, opposing_champ, count(*) AS games,
       avg(own.gold_earned - other.gold_earned) AS gold_lead,
       sum(own.cs - other.cs) / sum(game_duration / 60) AS cs_lead_per_min,
       avg((own.gold_earned > other.gold_earned)::INT) AS ahead_share
FROM players p
JOIN matches m ON m.match_id = p.match_id
JOIN figures own ON own.match_id = p.match_id AND own.player_champ = p.player_champ
JOIN figures other ON other.match_id = p.match_id AND other.player_champ = opposing_champ
WHERE game_duration > 600
  AND p.player_champ NOT IN ('', 'Unknown', opposing_champ)
  AND opposing_champ NOT IN ('', 'Unknown')
  AND own.gold_earned + own.cs + other.gold_earned + other.cs IS NOT NULL
GROUP BY ALL
