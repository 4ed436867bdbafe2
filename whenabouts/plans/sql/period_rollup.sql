-- Articles and mentions by era, century and decade, with subtotals.
-- uses: dated_articles, classify_era
SELECT CASE grouping(era, century, decade) WHEN 0 THEN 'decade' WHEN 1 THEN 'century' WHEN 3 THEN 'era' ELSE 'all' END
           AS level,
       era, century, decade, count(*) AS articles, coalesce(sum(bc_mentions + other_mentions), 0)::BIGINT AS mentions
FROM dated_articles JOIN classify_era USING (article_id)
GROUP BY ROLLUP (era, century, decade)
