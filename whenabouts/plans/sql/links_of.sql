-- The links in rows of (id, text), with normalised targets.
SELECT id, generate_subscripts(found, 1)::INT AS link_no, unnest(found) AS link_text,
       replace(regexp_replace(split_part(unnest(found), '|', 1),
                              '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), ' ', '_') AS target
FROM (SELECT id, regexp_extract_all(text, '\[\[([^\[\]]+)\]\]', 1) AS found FROM {input})
