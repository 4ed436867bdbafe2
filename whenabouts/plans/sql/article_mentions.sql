-- The mentions of each article, in order.
-- uses: extract_mentions
SELECT article_id, shard, title, list(mention ORDER BY mention_no) AS mentions
FROM extract_mentions JOIN clean_articles USING (article_id)
GROUP BY ALL
