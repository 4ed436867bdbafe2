-- The decade of each article once all lines have arrived.
-- uses: dated_articles
SELECT article_id, shard, title, decade FROM dated_articles
