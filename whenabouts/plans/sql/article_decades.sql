-- The exported decade of each dated article.
-- uses: dated_articles
SELECT shard, replace(title, ',', ' ') AS title, decade FROM dated_articles
