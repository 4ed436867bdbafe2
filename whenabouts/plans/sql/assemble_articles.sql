-- Whole articles before any cleaning.
-- uses: ordered_lines
SELECT article_id, shard,
       regexp_replace(replace(lines[1], '$$$===dump===$$$===Title===$$$', ''),
                      '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS title,
       lines
FROM (SELECT article_id, shard, list(line ORDER BY pos) AS lines
      FROM ordered_lines WHERE article_id IS NOT NULL GROUP BY ALL)
