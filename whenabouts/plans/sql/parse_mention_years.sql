-- Each different mention text and how it is read.
-- uses: mentions_of(clean_lines)
SELECT mention, year, CASE WHEN pattern_no = 1 THEN 'BC' ELSE 'AD' END AS own_era, count(*) AS uses
FROM mentions_of_clean_lines
GROUP BY ALL
