-- Accuracy by day of export.
-- uses: date_exported_records, build_truth
SELECT exported_at::DATE AS export_day,
       count(*) AS total, count(*) FILTER (hit) AS correct, correct / total AS accuracy,
       count(*) FILTER (is_bc) AS bc_total, count(*) FILTER (is_bc AND hit) AS bc_correct
FROM (SELECT exported_at, list_min([abs(y - centre) FOR y IN truth_years]) <= 5 AS hit, truth_years[1] < 0 AS is_bc
      FROM date_exported_records JOIN build_truth USING (title)
      WHERE status = 'dated' AND exported_at IS NOT NULL)
GROUP BY export_day
