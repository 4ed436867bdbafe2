-- The labelled articles and their lines in each shard.
-- uses: build_labelled
SELECT shard, count(*) AS articles, sum(len(lines))::BIGINT AS lines FROM build_labelled GROUP BY shard
