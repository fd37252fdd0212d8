SELECT feed, line_id, code, name, percent_of_discount, listings FROM lookup_lines
