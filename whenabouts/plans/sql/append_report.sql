-- The first entry of a report history.
-- uses: evaluate_dating
SELECT 20::DOUBLE AS ratio_pct, 1 AS entry_no, 5 AS radius, * EXCLUDE (ratio) FROM evaluate_dating
