-- uses: threshold_sweep
SELECT model, CASE WHEN f1 > 0 THEN threshold ELSE 0.5 END AS threshold, f1
FROM threshold_sweep
QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold_pct) = 1
