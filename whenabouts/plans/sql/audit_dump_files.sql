-- Figures for each file of the dump.
-- uses: ordered_lines
SELECT shard, file_name, row_count, count(*) AS line_count, null_lines, count(*) FILTER (is_title) AS title_lines,
       count(*) FILTER (NOT is_title AND contains(line, '$$$===dump===$$$===Title===$$$')) AS stray_marker_lines,
       coalesce(min(pos) FILTER (is_title) - min(pos), count(*)) AS carried_lines, max(length(line)) AS longest_line
FROM ordered_lines
JOIN (SELECT shard, file_name, count(*) AS row_count, count(DISTINCT line_id) FILTER (line IS NULL) AS null_lines
      FROM dump_lines GROUP BY ALL) USING (shard, file_name)
GROUP BY ALL
