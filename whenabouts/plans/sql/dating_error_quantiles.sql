-- Exact quantiles of the absolute error.
-- uses: computed_vs_truth
SELECT slice, pct, len(errors) AS articles, errors[(pct * len(errors) + 99) // 100] AS abs_error
FROM (SELECT slice, list(abs(error) ORDER BY abs(error)) AS errors
      FROM (SELECT unnest(['all', CASE WHEN is_bc THEN 'bc' ELSE 'ad' END]) AS slice, error FROM computed_vs_truth)
      GROUP BY slice),
     unnest([25, 50, 75, 90, 95, 99, 100]) AS pcts(pct)
