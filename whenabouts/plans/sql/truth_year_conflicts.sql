-- Titles whose true years span more than one period.
-- uses: build_truth
SELECT title, len(truth_years) AS year_count, len(list_distinct(truth_years)) AS distinct_years,
       truth_years[1] AS first_year, truth_years[-1] AS last_year,
       len([y FOR y IN truth_years IF y BETWEEN year AND year + 10]) AS best_cover, year AS best_start,
       first_year < 0 AND last_year >= 0 AS mixed_era
FROM (SELECT *, unnest(list_distinct(truth_years)) AS year FROM build_truth WHERE truth_years[-1] - truth_years[1] > 10)
QUALIFY row_number() OVER (PARTITION BY title ORDER BY best_cover DESC, year) = 1
