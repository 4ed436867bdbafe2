-- The rows of the period table.
-- uses: dated_articles, classify_era
SELECT 20::DOUBLE AS ratio_pct, article_id, shard, title, era, centre - 5 AS period_start, centre + 5 AS period_end
FROM dated_articles JOIN classify_era USING (article_id, title)
