-- For each year, the articles about it and those that mention it.
-- uses: usable_mentions, dated_articles
SELECT year, count(*) - count(article_id) AS covering_articles, count(DISTINCT article_id) AS mentioning_articles,
       count(article_id) AS mentions
FROM (SELECT signed_year AS year, article_id FROM usable_mentions
      UNION ALL SELECT centre + step, NULL FROM dated_articles, range(-5, 6) AS steps(step))
GROUP BY year
