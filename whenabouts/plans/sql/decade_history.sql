-- Runs of a title's exports with equal status and decade.
-- uses: date_exported_records
SELECT title, version_no, status, decade, count(*) AS records, min(exported_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY title ORDER BY version_no) AS valid_to
FROM (SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY title ORDER BY exported_at, chunk_id, record_no))::INT
                AS version_no
      FROM (SELECT *, status IS DISTINCT FROM lag(status) OVER w OR decade IS DISTINCT FROM lag(decade) OVER w AS opens
            FROM date_exported_records
            WHERE exported_at IS NOT NULL
            WINDOW w AS (PARTITION BY title ORDER BY exported_at, chunk_id, record_no)))
GROUP BY title, version_no, status, decade
