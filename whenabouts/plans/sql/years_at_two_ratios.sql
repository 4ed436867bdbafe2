-- Signed years under BC ratios of 20 and 50 percent.
-- uses: years_of(clean_lines)
SELECT {'article_id': id, 'ratio_pct': ratio_pct, 'radius': reach, 'era': vote} AS id, reach AS radius,
       CASE WHEN vote = 'BC' THEN -year ELSE year END AS signed_year
FROM (SELECT *, CASE WHEN bc_mentions > 0 AND 100 * bc_mentions >= ratio_pct * other_mentions
                     THEN 'BC' ELSE 'AD' END AS vote
      FROM years_of_clean_lines,
           unnest([20, 50]) AS ratios(ratio_pct),
           unnest([5]) AS radii(reach))
