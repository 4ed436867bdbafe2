-- The lines of the clean articles, numbered from 0, ready for the patterns.
-- uses: clean_articles
SELECT article_id AS id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line,
       'usual' AS months, 0 AS dropped
FROM clean_articles
