-- The articles that mention each year.
-- uses: usable_mentions, dated_articles
SELECT signed_year AS year, article_id, signed_year - (signed_year % 100 + 100) % 100 AS century, title,
       count(*) AS mentions, min(line_no) AS first_line_no, abs(signed_year - centre) <= 5 AS in_period
FROM usable_mentions JOIN dated_articles USING (article_id)
GROUP BY signed_year, article_id, title, centre
