-- Each line of the dump once, with its place in its shard and the article that it belongs to.
SELECT *,
       row_number() OVER so_far - 1 AS pos,
       last_value(CASE WHEN is_title THEN line_id END IGNORE NULLS) OVER so_far AS article_id
FROM (SELECT DISTINCT line_id, shard, file_name, coalesce(line, '') AS line,
             coalesce(starts_with(line, '$$$===dump===$$$===Title===$$$'), false) AS is_title
      FROM dump_lines)
WINDOW so_far AS (PARTITION BY shard ORDER BY file_name, line_id ROWS UNBOUNDED PRECEDING)
