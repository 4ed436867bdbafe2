-- The lines of the clean articles outside their infoboxes.
-- uses: boxed_lines
SELECT * FROM clean_lines ANTI JOIN boxed_lines USING (id, line_no)
