-- The ten articles with the highest peak score in each decade.
-- uses: period_support
SELECT decade, row_number() OVER (PARTITION BY decade ORDER BY peak_score DESC, title, article_id)::INT AS place,
       article_id, title, peak_score
FROM dated_articles JOIN period_support USING (article_id)
QUALIFY place <= 10
