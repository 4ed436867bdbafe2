-- For each name that only redirects have, the first tagged line of the first of them.
-- uses: cut_articles
SELECT replace(title, ' ', '_') AS id,
       arg_min([line FOR line IN kept IF contains(line, '#REDIRECT')][1], article_id) AS text
FROM cut_articles
WHERE title != ''
GROUP BY id
HAVING bool_and(is_redirect)
