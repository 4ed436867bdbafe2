-- The twenty words most typical of each century.
-- uses: dated_articles
SELECT century, row_number() OVER (PARTITION BY century ORDER BY score DESC, word)::INT AS place,
       word, articles, all_articles, score
FROM (SELECT century, word, count(DISTINCT id) AS articles,
             (sum(articles) OVER (PARTITION BY word))::BIGINT AS all_articles,
             articles * articles / all_articles AS score
      FROM (SELECT id, lower(unnest(regexp_extract_all(
                       replace(line, '$$$===dump===$$$===dump===$$$', ' '), '\pL+'))) AS word
            FROM clean_lines WHERE line_no > 0)
      JOIN dated_articles ON id = article_id
      GROUP BY century, word)
QUALIFY place <= 20
