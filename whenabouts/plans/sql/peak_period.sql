-- The top score, centre and period of each dated article.
-- uses: period_support
SELECT article_id, peak_score, centre, centre - 5 AS period_start, centre + 5 AS period_end
FROM dated_articles JOIN period_support USING (article_id)
