-- The place of each line in its shard.
-- uses: ordered_lines
SELECT line_id, shard, pos FROM ordered_lines
