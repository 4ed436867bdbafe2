-- The decade of each dated article.
-- uses: dated_articles
SELECT article_id, title, decade FROM dated_articles
