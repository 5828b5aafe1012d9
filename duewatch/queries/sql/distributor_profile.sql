-- uses: sale_orders
SELECT distributor_id,
       avg(delay) AS rolling_avg_delay,
       sum(is_overdue) / count(*) AS rolling_overdue_rate,
       coalesce(stddev_samp(delay), 0) AS payment_volatility,
       count(order_id) AS dist_txn_count,
       avg(transaction_value) AS dist_avg_value
FROM sale_orders
WHERE distributor_id IS NOT NULL
GROUP BY distributor_id
