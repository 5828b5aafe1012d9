-- uses: scored_sales
SELECT *, total_value * risk_score / 100 AS value_at_risk
FROM scored_sales
WHERE payment_status = 'PENDING' AND total_value > 0
  AND risk_score IS NOT NULL AND transaction_id IS NOT NULL
