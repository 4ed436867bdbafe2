-- The last profile of each title within its chunk.
-- uses: article_profiles
SELECT * FROM article_profiles QUALIFY record_no = max(record_no) OVER (PARTITION BY chunk_id, title)
