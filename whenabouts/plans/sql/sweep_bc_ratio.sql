-- Accuracy by BC ratio.
-- uses: centres_of(years_by_ratio)
SELECT ratio_pct::INT AS ratio_pct,
       count(*) FILTER (is_bc AND hit) AS bc_correct,
       count(*) FILTER (is_bc) AS bc_total,
       bc_correct / nullif(bc_total, 0) AS bc_accuracy,
       count(hit) AS total,
       count(*) FILTER (hit) AS correct,
       correct / nullif(total, 0) AS accuracy,
       row_number() OVER (ORDER BY correct DESC, ratio_pct) = 1 AS is_best
FROM range(0, 101, 5) AS ratios(ratio_pct)
LEFT JOIN (SELECT id.ratio_pct, list_min([abs(y - centre) FOR y IN truth_years]) <= 5 AS hit,
                  truth_years[1] < 0 AS is_bc
           FROM centres_of_years_by_ratio JOIN build_labelled ON id.article_id = article_id) USING (ratio_pct)
GROUP BY ratio_pct
