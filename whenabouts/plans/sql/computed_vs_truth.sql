-- Each labelled article's period beside its nearest true year.
-- uses: dated_articles, build_truth
SELECT article_id, title, centre - 5 AS period_start, centre + 5 AS period_end,
       abs(centre - year) <= 5 AS hit, is_bc, year AS nearest_truth_year, centre - year AS error
FROM (SELECT article_id, title, centre, truth_years[1] < 0 AS is_bc, unnest(truth_years) AS year
      FROM dated_articles JOIN build_truth USING (title))
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY abs(centre - year), year) = 1
