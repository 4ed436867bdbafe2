-- The articles about each decade.
-- uses: dated_articles
WITH counts AS (SELECT decade, count(*) AS articles, count(DISTINCT title) AS titles FROM dated_articles GROUP BY ALL)
SELECT c.*, c.articles / sum(c.articles) OVER () AS share,
       (sum(c.articles) OVER (ORDER BY c.decade))::BIGINT AS cumulative_articles,
       c.articles - coalesce(earlier.articles, 0) AS change
FROM counts c LEFT JOIN counts earlier ON earlier.decade = c.decade - 10
