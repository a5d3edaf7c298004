SELECT * FROM ranked_lines
