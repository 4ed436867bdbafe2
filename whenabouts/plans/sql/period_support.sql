-- How well its mentions back each period.
-- uses: score_years, dated_articles
SELECT article_id, usable_mentions, supporting, supporting / usable_mentions AS support,
       peak_score, peak_years, peak_spread
FROM (SELECT article_id, count(*) AS usable_mentions, count(*) FILTER (abs(signed_year - centre) <= 5) AS supporting
      FROM usable_mentions JOIN dated_articles USING (article_id) GROUP BY ALL)
JOIN (SELECT article_id, score AS peak_score, count(*) AS peak_years, max(year) - min(year) AS peak_spread
      FROM (FROM score_years QUALIFY score = max(score) OVER (PARTITION BY article_id)) GROUP BY ALL) USING (article_id)
