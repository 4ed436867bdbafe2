-- For each article, the others about the same time.
-- uses: dated_articles
SELECT article_id, a.centre,
       (sum(n) FILTER (b.centre = a.centre) - 1)::BIGINT AS same_period,
       (sum(n) FILTER (abs(b.centre - a.centre) <= 10) - 1)::BIGINT AS overlapping,
       min(abs(b.centre - a.centre)) FILTER (b.centre != a.centre OR n > 1) AS nearest_gap
FROM dated_articles a, (SELECT centre, count(*) AS n FROM dated_articles GROUP BY centre) b
GROUP BY ALL
