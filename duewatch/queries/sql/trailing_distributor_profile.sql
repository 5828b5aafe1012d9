-- uses: sale_orders
SELECT days.distributor_id, days.order_date,
       avg(delay) AS rolling_avg_delay,
       avg(is_overdue) AS rolling_overdue_rate,
       coalesce(stddev_samp(delay), 0) AS payment_volatility,
       count(order_id) AS dist_txn_count,
       avg(transaction_value) AS dist_avg_value
FROM (SELECT DISTINCT distributor_id, order_date FROM sale_orders) AS days
JOIN sale_orders AS recent
  ON recent.distributor_id = days.distributor_id
 AND recent.order_date BETWEEN days.order_date - 89 AND days.order_date
GROUP BY days.distributor_id, days.order_date
