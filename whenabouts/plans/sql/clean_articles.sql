-- Articles without references, and no redirects.
-- uses: cut_articles
SELECT article_id, shard, title, kept AS lines FROM cut_articles WHERE NOT is_redirect
