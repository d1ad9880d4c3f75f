SELECT rune_id, rune_name FROM pinned_runes
