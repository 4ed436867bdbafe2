-- The pages that each displayed link text leads to.
-- uses: links_of(clean_texts), resolve_redirects
SELECT display_name, page, count(*) AS link_count, count(DISTINCT source) AS source_pages,
       count(*) / sum(count(*)) OVER (PARTITION BY display_name) AS share, wiki_pages.centre
FROM (SELECT replace(title, ' ', '_') AS source, split_part(target, '#', 1) AS name,
             regexp_replace(coalesce(nullif(split_part(link_text, '|', 2), ''), split_part(link_text, '|', 1)),
                            '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS display_name
      FROM links_of_clean_texts JOIN clean_articles ON id = article_id
      WHERE title != '')
LEFT JOIN resolve_redirects ON name = redirect
JOIN wiki_pages ON page = coalesce(final_page, name)
WHERE display_name != ''
GROUP BY display_name, page, wiki_pages.centre
