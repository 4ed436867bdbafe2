-- The title and year of every usable date triple.
-- uses: parsed_triples
SELECT title, year FROM parsed_triples WHERE outcome = 'kept'
