-- Each line with the nearest title line at or before it.
-- uses: ordered_lines
SELECT line_id, shard, article_id FROM ordered_lines
