-- Where articles begin.
-- uses: ordered_lines
SELECT shard, file_name, line_id FROM ordered_lines WHERE is_title
