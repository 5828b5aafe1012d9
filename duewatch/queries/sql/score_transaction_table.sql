-- uses: prepared_transactions as unscored, stored_model_scores
SELECT * EXCLUDE (probability, risk_band),
       round_even(100 * probability * 100, 0) / 100 AS risk_score, risk_band
FROM stored_model_scores
WHERE probability IS NOT NULL
