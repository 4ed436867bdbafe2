-- Each different link text and its target.
-- uses: links_of(records)
SELECT DISTINCT link_text, target FROM links_of_records
