-- The article of every line and the line's place in it.
-- uses: ordered_lines
SELECT line_id, shard, article_id, (row_number() OVER (PARTITION BY article_id ORDER BY pos) - 1)::INT AS line_no
FROM ordered_lines
WHERE article_id IS NOT NULL
