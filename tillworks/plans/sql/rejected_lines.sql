SELECT feed, line_id, line, reason FROM checked_lines WHERE reason IS NOT NULL
