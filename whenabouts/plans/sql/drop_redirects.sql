-- The articles that are no redirects.
-- uses: clean_articles
SELECT article_id, shard, title FROM clean_articles
