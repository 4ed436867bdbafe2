-- The links of every record.
-- uses: links_of(records)
SELECT chunk_id, record_no, link_no, title, target FROM links_of_records JOIN records USING (id)
