-- The non-empty names of clean articles, with the centre of the first dated one.
-- uses: dated_articles
SELECT replace(title, ' ', '_') AS page, count(*) AS articles,
       arg_min(centre, article_id) FILTER (centre IS NOT NULL) AS centre
FROM clean_articles LEFT JOIN dated_articles USING (article_id, title)
WHERE title != ''
GROUP BY page
