-- The clean articles that mention a usable year.
-- uses: dated_articles
SELECT article_id, shard, title FROM dated_articles
