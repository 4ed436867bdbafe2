-- Each clean article as one text, with its reference section.
-- uses: cut_articles
SELECT article_id AS id, array_to_string(lines, chr(10)) AS text FROM cut_articles WHERE NOT is_redirect
