SELECT * FROM loaded_row_counts
