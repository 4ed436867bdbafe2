-- The titles that several clean articles share.
-- uses: dated_articles
SELECT title, count(*) AS articles, count(DISTINCT shard) AS shards, count(DISTINCT lines[2:]) AS distinct_texts,
       count(centre) AS dated, count(DISTINCT centre) AS distinct_periods,
       min(centre) AS earliest_centre, max(centre) AS latest_centre
FROM clean_articles LEFT JOIN dated_articles USING (article_id, shard, title)
GROUP BY title
HAVING count(*) > 1
