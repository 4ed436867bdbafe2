-- The lines of the records that survive the cut at the References heading.
-- uses: records
SELECT id, 0 AS line_no, 'usual' AS months, 0 AS dropped,
       unnest(CASE WHEN heading_no IS NULL THEN lines ELSE lines[:greatest(heading_no - 2, 1)] END) AS line
FROM (SELECT *, list_position([regexp_matches(line, '^ *=+ *References *=+ *$') FOR line IN lines], true) AS heading_no
      FROM (SELECT id, regexp_split_to_array(text, '\r\n|\n|\r') AS lines FROM records))
