-- Accuracy overall and for BC.
-- uses: evaluate_dating
SELECT * EXCLUDE (ratio) FROM evaluate_dating
