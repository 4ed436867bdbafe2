-- All lines of the records, ready for the patterns.
-- uses: records
SELECT id, 0 AS line_no, unnest(string_split(text, chr(10))) AS line, 'usual' AS months, 0 AS dropped FROM records
