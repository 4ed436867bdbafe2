-- All articles, redirects included, with the lines that survive the cut at the References heading.
-- uses: assemble_articles
SELECT *, list_bool_or([contains(line, '#REDIRECT') FOR line IN kept]) AS is_redirect
FROM (SELECT *, CASE WHEN heading_no IS NULL THEN lines ELSE lines[:greatest(heading_no - 2, 1)] END AS kept
      FROM (SELECT *, list_position([regexp_matches(line, '^ *=+ *References *=+ *$') FOR line IN lines], true)
                      AS heading_no
            FROM assemble_articles))
