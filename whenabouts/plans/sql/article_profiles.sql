-- Title, links, most frequent year and period of every record.
-- uses: links_of(records), top_year_of(records), centres_of(years_of(record_lines))
SELECT chunk_id, record_no, title, coalesce(links, []) AS links,
       top_year, coalesce(top_year_count, 0) AS top_year_count,
       centre - 5 AS period_start, centre + 5 AS period_end
FROM records
LEFT JOIN (SELECT id, list(target ORDER BY link_no) AS links FROM links_of_records GROUP BY id) USING (id)
LEFT JOIN top_year_of_records USING (id)
LEFT JOIN centres_of_years_of_record_lines USING (id)
