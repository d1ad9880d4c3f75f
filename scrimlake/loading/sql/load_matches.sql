SELECT match_id, patch_id, datetime, game_duration, game_mode, NULL::VARCHAR AS region
FROM loaded_matches
