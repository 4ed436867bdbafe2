-- The newest profile of each title once all chunks have arrived.
-- uses: article_profiles
SELECT title, chunk_id, record_no, links, top_year, top_year_count, period_start, period_end
FROM article_profiles JOIN records USING (chunk_id, record_no, title)
QUALIFY row_number() OVER (PARTITION BY title ORDER BY exported_at DESC NULLS LAST, chunk_id DESC, record_no DESC) = 1
