-- The period of each dated article.
-- uses: dated_articles
SELECT article_id, title, centre - 5 AS period_start, centre + 5 AS period_end FROM dated_articles
