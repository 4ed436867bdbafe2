-- The records of the chunks, each once.
SELECT {'chunk_id': chunk_id, 'record_no': record_no} AS id, *,
       regexp_replace(split_part(text, chr(10), 1),
                      '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS title
FROM (SELECT chunk_id, exported_at, generate_subscripts(pieces, 1)::INT AS record_no,
             replace(unnest(pieces), '$$$===dump===$$$===dump===$$$', '') AS text
      FROM (SELECT chunk_id, make_timestamp(epoch_us(exported_at)) AS exported_at,
                   [piece FOR piece IN string_split(chunk, '$$$===dump===$$$===Title===$$$')
                    IF regexp_matches(piece, '[^\t-\r\x1c-\x1f\x85\pZ]')] AS pieces
            FROM (SELECT DISTINCT * FROM dump_chunks)))
