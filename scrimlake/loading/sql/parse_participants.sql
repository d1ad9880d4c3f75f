SELECT match_id, seat, fetch_id, datetime, puuid, champ_name, lane, team_id, win,
       gold_earned, kills, deaths, assists, cs, vision_score, damage
FROM seats
