-- The links from pages about one decade to pages about another.
-- uses: wiki_pages, link_edges
SELECT *, edges / sum(edges) OVER (PARTITION BY source_decade) AS share
FROM (SELECT s.centre - (s.centre % 10 + 10) % 10 AS source_decade,
             t.centre - (t.centre % 10 + 10) % 10 AS target_decade,
             count(*) AS edges, sum(link_count)::BIGINT AS link_count
      FROM link_edges JOIN wiki_pages s ON source = s.page JOIN wiki_pages t ON target = t.page
      WHERE s.centre IS NOT NULL AND t.centre IS NOT NULL
      GROUP BY 1, 2)
