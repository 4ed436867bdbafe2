-- The weighted peak against three simpler ways to pick a year.
-- uses: usable_mentions, dated_articles, build_labelled, top_year_of(clean_texts)
WITH picks(method, article_id, pick) AS (
    SELECT 'peak', article_id, centre FROM dated_articles
    UNION ALL SELECT 'first', article_id, arg_min(signed_year, mention_no) FROM usable_mentions GROUP BY ALL
    UNION ALL SELECT 'median', article_id, quantile_disc(signed_year, 0.5) FROM usable_mentions GROUP BY ALL
    UNION ALL SELECT 'token', id, top_year FROM top_year_of_clean_texts
)
SELECT method, count(article_id) AS labelled, count(pick) AS answered,
       count(*) FILTER (list_min([abs(y - pick) FOR y IN truth_years]) <= 5) AS correct,
       correct / nullif(answered, 0) AS accuracy
FROM unnest(['peak', 'first', 'median', 'token']) AS methods(method)
LEFT JOIN build_labelled ON true
LEFT JOIN picks USING (method, article_id)
GROUP BY method
