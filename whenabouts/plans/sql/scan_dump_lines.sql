-- Every line of the dump with its shard.
-- uses: ordered_lines
SELECT shard, line FROM ordered_lines
