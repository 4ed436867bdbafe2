-- The first 100 wrongly dated articles with BC truth.
-- uses: computed_vs_truth
SELECT article_id, title, period_start, period_end, truth_years
FROM computed_vs_truth JOIN build_truth USING (title)
WHERE is_bc AND NOT hit
ORDER BY title, article_id
LIMIT 100
