-- The last record of each title in each chunk.
-- uses: records
SELECT chunk_id, max(record_no) AS record_no, title FROM records GROUP BY ALL
