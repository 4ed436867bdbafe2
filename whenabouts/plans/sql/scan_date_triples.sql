-- The lines with the date predicate.
SELECT line FROM infobox_triples WHERE contains(line, '<http://kb.example/ontology/date>')
