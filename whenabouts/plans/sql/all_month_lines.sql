-- The clean lines, to be read with all twelve months.
-- uses: clean_lines
SELECT * REPLACE ('all' AS months) FROM clean_lines
