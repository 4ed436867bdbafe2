-- One triple for each dated page that no true date names.
-- uses: wiki_pages, build_truth
SELECT page, centre AS year,
       format('<http://kb.example/resource/{}> <http://kb.example/ontology/inferredYear> "{}{:04d}"^^<{}> .',
              url_encode(page), if(centre < 0, '-', ''), abs(centre), 'http://kb.example/type/year') AS line
FROM wiki_pages
WHERE centre IS NOT NULL
  AND page NOT IN (SELECT replace(CASE WHEN regexp_full_match(title, '([^%]|%[0-9A-Fa-f]{2})*')
                                       THEN coalesce(try(url_decode(title)), title) ELSE title END, ' ', '_')
                   FROM build_truth)
