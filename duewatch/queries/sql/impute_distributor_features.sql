-- uses: described_sales
SELECT transaction_id, order_id, distributor_id, rolling_avg_delay, rolling_overdue_rate,
       payment_volatility, dist_txn_count, dist_avg_value, imputed
FROM described_sales
