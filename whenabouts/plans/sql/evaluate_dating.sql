-- Accuracy at a BC ratio of 20 percent.
-- uses: computed_vs_truth
SELECT 0.2::DOUBLE AS ratio,
       count(*) FILTER (is_bc AND hit) AS bc_correct,
       count(*) FILTER (is_bc) AS bc_total,
       bc_correct / nullif(bc_total, 0) AS bc_accuracy,
       count(hit) AS total,
       count(*) FILTER (hit) AS correct,
       correct / nullif(total, 0) AS accuracy
FROM computed_vs_truth
