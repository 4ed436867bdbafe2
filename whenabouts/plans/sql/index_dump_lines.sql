-- Each shard's lines, numbered across its files.
-- uses: ordered_lines
SELECT shard, pos, file_name, line, is_title FROM ordered_lines
