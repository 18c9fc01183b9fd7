-- uses: labelled_lines
SELECT * EXCLUDE (move_id, write_date) FROM labelled_lines
