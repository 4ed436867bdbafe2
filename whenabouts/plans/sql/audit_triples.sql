-- The lines of each triple file by outcome.
-- uses: parsed_triples
SELECT file_name, outcome, count(*) AS line_count, count(DISTINCT line) AS distinct_lines
FROM parsed_triples
GROUP BY ALL
