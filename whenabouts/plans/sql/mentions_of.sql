-- One row per mention in the given lines, with its year and its place among those of its id.
-- uses: turns_of({input})
SELECT id, row_number() OVER (PARTITION BY id ORDER BY line_no, pattern_no, place)::INT AS mention_no,
       line_no::INT AS line_no, pattern_no, mention,
       CASE WHEN length(digits) <= 15 THEN digits::BIGINT END AS year
FROM (SELECT *, regexp_extract_all(mention, '[0-9]+')[-1] AS digits
      FROM (SELECT id, line_no, pattern_no, generate_subscripts(found, 1) AS place, unnest(found) AS mention
            FROM turns_of_{input}))
