-- The dump table that a flat folder amounts to: each shard has every file whose name starts with its own.
SELECT dense_rank() OVER (ORDER BY prefix, line_id) AS line_id, prefix AS shard, file_name, line
FROM (SELECT DISTINCT shard AS prefix FROM dump_lines) JOIN dump_lines ON starts_with(file_name, prefix)
