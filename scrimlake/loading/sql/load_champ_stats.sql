SELECT match_id, champ_name, gold_earned, kills, deaths, assists, cs, vision_score
FROM loaded_champions
