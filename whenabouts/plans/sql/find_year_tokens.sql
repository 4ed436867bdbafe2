-- The bare years in every record.
-- uses: year_tokens_of(records)
SELECT id.chunk_id, id.record_no, token_no, token, year FROM year_tokens_of_records
