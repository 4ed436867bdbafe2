-- The span of the centres of each category's articles.
-- uses: links_of(uncut_texts), dated_articles
SELECT category, count(*) AS articles, count(centre) AS dated, min(centre) AS earliest_centre,
       quantile_disc(centre, 0.5) AS median_centre, max(centre) AS latest_centre
FROM (SELECT DISTINCT id, substr(target, 10) AS category FROM links_of_uncut_texts WHERE target LIKE 'Category:_%')
LEFT JOIN dated_articles ON id = article_id
GROUP BY category
