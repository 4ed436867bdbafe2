-- Pages dated far from the median of their neighbours.
-- uses: wiki_pages, link_edges
SELECT *, abs(centre + neighbour_centre) <= 100 AS era_flip
FROM (SELECT p.page, p.centre, count(n.centre) AS dated_neighbours, quantile_disc(n.centre, 0.5) AS neighbour_centre
      FROM (SELECT source, target FROM link_edges UNION SELECT target, source FROM link_edges)
      JOIN wiki_pages p ON source = p.page JOIN wiki_pages n ON target = n.page
      GROUP BY ALL)
WHERE dated_neighbours >= 3 AND abs(centre - neighbour_centre) > 100
