-- The first year in each article's infoboxes, against the truth and the dating of the other lines.
-- uses: centres_of(years_of(unboxed_lines)), build_truth
SELECT article_id, title, infobox_year, list_contains(truth_years, infobox_year) AS in_truth,
       centre, abs(centre - infobox_year) <= 5 AS hit
FROM (SELECT id, arg_min(found.digits::BIGINT * if(starts_with(found.rest, ' BC'), -1, 1), line_no) AS infobox_year
      FROM (SELECT id, line_no, regexp_extract(line, '([0-9]+)([^0-9]*)$', ['digits', 'rest']) AS found
            FROM boxed_lines WHERE regexp_matches(line, '^ *\| *date *='))
      WHERE length(found.digits) BETWEEN 1 AND 4
      GROUP BY id)
LEFT JOIN centres_of_years_of_unboxed_lines USING (id)
JOIN clean_articles ON id = article_id
LEFT JOIN build_truth USING (title)
