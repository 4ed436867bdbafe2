-- The text lines of the export.
-- uses: article_decades
SELECT shard, title || ',' || decade AS line FROM article_decades
