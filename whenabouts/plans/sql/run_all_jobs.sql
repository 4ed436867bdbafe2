-- The size of each output, and the run that wrote it.
-- uses: article_mentions, dated_articles, build_labelled
SELECT 'mentions' AS store, count(*) AS row_count, 1 AS run_no FROM article_mentions
UNION ALL SELECT 'periods', count(*), 1 FROM dated_articles
UNION ALL SELECT 'decades', count(*), 1 FROM dated_articles
UNION ALL SELECT 'truth', count(*), 1 FROM build_truth
UNION ALL SELECT 'labelled', count(*), 2 FROM build_labelled
UNION ALL SELECT 'report', 1, 2
