-- How many triples give a title each year.
-- uses: parsed_triples
SELECT title, year, count(*) AS n FROM parsed_triples WHERE outcome = 'kept' GROUP BY ALL
