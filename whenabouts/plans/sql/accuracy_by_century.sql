-- Coverage and accuracy by the century of the lowest true year.
-- uses: computed_vs_truth, build_labelled
SELECT truth_years[1] - (truth_years[1] % 100 + 100) % 100 AS century,
       count(*) AS labelled, count(hit) AS dated, count(*) FILTER (hit) AS correct,
       dated / labelled AS coverage, correct / nullif(dated, 0) AS accuracy
FROM build_labelled LEFT JOIN computed_vs_truth USING (article_id)
GROUP BY century
