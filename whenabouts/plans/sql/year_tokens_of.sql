-- The words that look like a bare year in rows of (id, text).
SELECT id, token_no::INT AS token_no, token, regexp_extract(token, '[0-9]+')::BIGINT AS year
FROM (SELECT id, generate_subscripts(tokens, 1) AS token_no, unnest(tokens) AS token
      FROM (SELECT id, regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x85\pZ]+') AS tokens FROM {input}))
WHERE regexp_full_match(token, '[,.!?(]*([0-9]{2,3}|[12][0-9]{3})[,.!?)]*')
