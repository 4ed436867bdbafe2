-- Accuracy at every ratio at which a vote turns, by judging each article at each of them.
-- uses: centres_of(years_by_era)
WITH outcomes AS (
    SELECT id.sign, id.bc, id.other, list_min([abs(y - centre) FOR y IN truth_years]) <= 5 AS hit,
           truth_years[1] < 0 AS is_bc
    FROM centres_of_years_by_era JOIN build_labelled ON id.article_id = article_id
),
ratios AS (
    SELECT bc // gcd(bc, other) AS numerator, other // gcd(bc, other) AS denominator
    FROM outcomes WHERE bc > 0 AND other > 0
    UNION VALUES (1, 8), (1, 5), (1, 0)
)
SELECT numerator, denominator,
       count(*) FILTER (sign = -1) AS voted_bc,
       count(*) FILTER (is_bc AND hit) AS bc_correct,
       count(*) FILTER (is_bc) AS bc_total,
       count(hit) AS total,
       count(*) FILTER (hit) AS correct,
       correct / nullif(total, 0) AS accuracy,
       row_number() OVER (ORDER BY correct DESC, numerator / denominator) = 1 AS is_best
FROM ratios LEFT JOIN outcomes ON (sign = -1) = (bc > 0 AND bc * denominator >= other * numerator)
GROUP BY numerator, denominator
