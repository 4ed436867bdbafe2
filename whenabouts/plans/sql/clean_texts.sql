-- Each clean article as one text.
-- uses: clean_articles
SELECT article_id AS id, array_to_string(lines, chr(10)) AS text FROM clean_articles
