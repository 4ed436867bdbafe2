-- Accuracy and coverage when periods below a peak score are withheld.
-- uses: computed_vs_truth, period_support
SELECT DISTINCT peak_score AS min_score, count(*) OVER at_least AS kept, count(*) FILTER (hit) OVER at_least AS correct,
       correct / kept AS accuracy, kept / count(*) OVER () AS coverage
FROM computed_vs_truth JOIN period_support USING (article_id)
WINDOW at_least AS (ORDER BY peak_score DESC)
