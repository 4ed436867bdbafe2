-- The clean lines of each dated article, with its century unless that is far off.
-- uses: dated_articles
SELECT CASE WHEN abs(centre) <= 9999 THEN century END AS century, title, lines
FROM dated_articles JOIN clean_articles USING (article_id, title)
