-- The articles with mentions, and those mentions, in each shard.
-- uses: article_mentions
SELECT shard, count(*) AS articles, sum(len(mentions))::BIGINT AS mentions FROM article_mentions GROUP BY shard
