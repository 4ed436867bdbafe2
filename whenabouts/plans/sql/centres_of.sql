-- The centre of each id, from rows of (id, signed_year, radius). 232792560 is lcm(1..21).
SELECT id, ((total - (total % ties + ties) % ties) // ties)::BIGINT AS centre
FROM (SELECT id, sum(y) AS total, count(*) AS ties
      FROM (SELECT id, signed_year + step AS y, sum(232792560 // (abs(step) + 1)) AS score
            FROM (SELECT id, signed_year, unnest(range(-radius, radius + 1)) AS step
                  FROM {input} WHERE signed_year IS NOT NULL)
            GROUP BY id, y
            QUALIFY score = max(score) OVER (PARTITION BY id))
      GROUP BY id)
