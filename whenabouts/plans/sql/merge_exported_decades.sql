-- The decade of each title: from its newest export, or else from the dump.
-- uses: dated_articles, date_exported_records
SELECT title, decade, chunk_id, record_no
FROM (FROM date_exported_records
      QUALIFY row_number() OVER (PARTITION BY title
                                 ORDER BY exported_at DESC NULLS LAST, chunk_id DESC, record_no DESC) = 1)
WHERE status = 'dated'
UNION ALL
SELECT title, arg_min(decade, article_id), NULL, NULL
FROM dated_articles
WHERE title NOT IN (SELECT title FROM records)
GROUP BY title
