-- The fold of each labelled title: the CRC-32 of its UTF-8 bytes, modulo 5.
-- uses: build_labelled
SELECT title, (xor(list_reduce(
           flatten([[(('0x' || pair)::BIGINT >> place) & 1 FOR place IN range(8)]
                    FOR pair IN regexp_extract_all(hex(title), '..')]),
           lambda crc, b: xor(crc >> 1, xor(crc & 1, b) * 3988292384),
           4294967295), 4294967295) % 5)::INT AS fold
FROM (SELECT DISTINCT title FROM build_labelled)
