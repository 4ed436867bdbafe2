-- The most frequent bare year of each record.
-- uses: top_year_of(records)
SELECT chunk_id, record_no, top_year, coalesce(top_year_count, 0) AS top_year_count
FROM records LEFT JOIN top_year_of_records USING (id)
