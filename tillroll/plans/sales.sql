-- uses: judged_lines
SELECT * FROM judged_lines WHERE is_first AND is_valid
