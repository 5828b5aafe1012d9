-- uses: scored_sales
SELECT transaction_id, date, sku_id, order_id, distributor_id, overdue_flag, risk_score, risk_band
FROM scored_sales
