-- The titled records of the chunks.
-- uses: records
SELECT chunk_id, record_no, title, text FROM records
