-- uses: described_sales as unscored, stored_model_scores
SELECT *, 100 * probability AS risk_score
FROM stored_model_scores
