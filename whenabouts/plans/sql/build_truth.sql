-- The true years of each title, ascending and with repeats.
-- uses: parsed_triples
SELECT title, list(year ORDER BY year) AS truth_years FROM parsed_triples WHERE outcome = 'kept' GROUP BY title
