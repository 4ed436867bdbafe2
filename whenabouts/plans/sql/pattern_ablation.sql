-- Accuracy without each pattern in turn.
-- uses: centres_of(years_of(ablated_lines))
SELECT dropped::INT AS dropped_pattern, count(hit) AS total, count(*) FILTER (hit) AS correct,
       correct / nullif(total, 0) AS accuracy, correct - first(correct) OVER (ORDER BY dropped) AS correct_change
FROM range(12) AS choices(dropped)
LEFT JOIN (SELECT id.dropped, list_min([abs(y - centre) FOR y IN truth_years]) <= 5 AS hit
           FROM centres_of_years_of_ablated_lines JOIN build_labelled ON id.article_id = article_id) USING (dropped)
GROUP BY dropped
