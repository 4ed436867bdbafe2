-- For each fold, the setting that is best on the others, and how it does on this one.
-- uses: centres_of(years_by_setting), title_folds
SELECT fold, ratio_pct, radius, train_correct, test_total, test_correct,
       test_correct / nullif(test_total, 0) AS test_accuracy
FROM (SELECT folds.fold, ratios.ratio_pct, radii.radius,
             count(*) FILTER (hit AND tried.fold != folds.fold) AS train_correct,
             count(*) FILTER (tried.fold = folds.fold) AS test_total,
             count(*) FILTER (hit AND tried.fold = folds.fold) AS test_correct
      FROM unnest([0, 1, 2, 3, 4]) AS folds(fold)
      CROSS JOIN unnest([10, 20, 50, 100]) AS ratios(ratio_pct)
      CROSS JOIN unnest([2, 5, 10]) AS radii(radius)
      LEFT JOIN (SELECT id.ratio_pct, id.radius, fold, list_min([abs(y - centre) FOR y IN truth_years]) <= 5 AS hit
                 FROM centres_of_years_by_setting
                 JOIN build_labelled ON id.article_id = article_id
                 JOIN title_folds USING (title)) AS tried USING (ratio_pct, radius)
      GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY fold ORDER BY train_correct DESC, ratio_pct, radius) = 1
