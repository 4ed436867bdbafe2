-- Connected components, by passing the lowest name along the links until nothing changes.
-- uses: wiki_pages, link_edges
WITH RECURSIVE both_ways AS (SELECT source, target FROM link_edges UNION SELECT target, source FROM link_edges),
lowest(page, component) USING KEY (page) AS (
    SELECT page, page FROM wiki_pages
    UNION ALL
    SELECT target, min(changed.component)
    FROM lowest changed JOIN both_ways ON changed.page = source JOIN recurring.lowest known ON known.page = target
    WHERE changed.component < known.component
    GROUP BY target
)
SELECT page, component, count(*) OVER whole AS component_pages, count(centre) OVER whole AS component_dated
FROM lowest JOIN wiki_pages USING (page)
WINDOW whole AS (PARTITION BY component)
