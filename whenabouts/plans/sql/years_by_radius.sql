-- Signed years of the labelled articles, once for each radius.
-- uses: years_of(clean_lines), build_labelled
SELECT {'article_id': id, 'ratio_pct': ratio_pct, 'radius': reach, 'era': vote} AS id, reach AS radius,
       CASE WHEN vote = 'BC' THEN -year ELSE year END AS signed_year
FROM (SELECT *, CASE WHEN bc_mentions > 0 AND 100 * bc_mentions >= ratio_pct * other_mentions
                     THEN 'BC' ELSE 'AD' END AS vote
      FROM years_of_clean_lines,
           unnest([20]) AS ratios(ratio_pct),
           unnest([0, 1, 2, 3, 5, 7, 10, 15, 20]) AS radii(reach)
      WHERE id IN (SELECT article_id FROM build_labelled))
