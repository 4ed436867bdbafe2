-- Whether each labelled article's period holds a true year.
-- uses: computed_vs_truth
SELECT article_id, period_start, period_end, hit FROM computed_vs_truth
