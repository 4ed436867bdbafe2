-- Every triple line with its title, its year and its outcome.
SELECT *, CASE WHEN line = '' THEN 'blank'
               WHEN NOT contains(line, '<http://kb.example/ontology/date>') THEN 'other'
               WHEN title IS NULL THEN 'no_title'
               WHEN year IS NULL THEN 'no_year'
               ELSE 'kept' END AS outcome
FROM (SELECT file_name, coalesce(line, '') AS line,
             nullif(regexp_extract(line, '<http://kb\.example/resource/([^>]+)>', 1), '') AS title,
             nullif(regexp_extract(line, '(-?[0-9]{4})-[0-9]{2}-[0-9]{2}', 1), '')::BIGINT AS year
      FROM infobox_triples)
