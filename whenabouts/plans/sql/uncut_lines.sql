-- All lines of the clean articles, those of the reference sections too.
-- uses: cut_articles
SELECT article_id AS id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line,
       'usual' AS months, 0 AS dropped
FROM cut_articles
WHERE NOT is_redirect
