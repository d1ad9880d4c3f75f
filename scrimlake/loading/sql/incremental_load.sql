SELECT match_id, datetime, patch_id, game_duration, mark FROM new_matches
