-- The labelled articles with their different true years.
-- uses: build_labelled
SELECT article_id, title, list_sort(list_distinct(truth_years)) AS distinct_years FROM build_labelled
