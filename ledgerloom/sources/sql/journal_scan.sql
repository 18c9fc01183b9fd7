SELECT * EXCLUDE (move_id, write_date) FROM journal_lines
