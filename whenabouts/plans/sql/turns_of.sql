-- The patterns applied in turn to rows of (id, line_no, line, months, dropped).
-- One row per line and pattern, with what that pattern found and the text that it left.
-- uses: date_patterns
WITH RECURSIVE turns AS (
    SELECT id, line_no, months, dropped, 0 AS pattern_no, []::VARCHAR[] AS found, line AS rest
    FROM {input}
    WHERE regexp_matches(line, '[1-9]')
    UNION ALL
    SELECT id, line_no, months, dropped, pattern_no, found,
           list_reduce(found, lambda text, mention: replace(text, mention, 'SEPARATOR'), rest)
    FROM (SELECT id, line_no, t.months, dropped, p.pattern_no, rest,
                 CASE WHEN p.pattern_no = dropped THEN [] ELSE regexp_extract_all(rest, pattern) END AS found
          FROM turns t JOIN date_patterns p ON p.months = t.months AND p.pattern_no = t.pattern_no + 1)
)
SELECT id, line_no, pattern_no, found, rest FROM turns
