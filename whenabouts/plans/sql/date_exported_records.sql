-- Every record, cleaned and dated like an article.
-- uses: centres_of(years_of(clean_record_lines))
SELECT chunk_id, record_no, title, exported_at,
       CASE WHEN is_redirect THEN 'redirect' WHEN centre IS NULL THEN 'undated' ELSE 'dated' END AS status,
       centre, centre - (centre % 10 + 10) % 10 AS decade
FROM records
JOIN (SELECT id, bool_or(contains(line, '#REDIRECT')) AS is_redirect FROM clean_record_lines GROUP BY id) USING (id)
LEFT JOIN centres_of_years_of_clean_record_lines dated ON dated.id = records.id AND NOT is_redirect
