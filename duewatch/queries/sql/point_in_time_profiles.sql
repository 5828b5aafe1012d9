-- uses: joined_sales, sale_orders
SELECT transaction_id, sale.order_id, sale.distributor_id, date,
       count(delay) AS known_orders,
       avg(delay) AS prior_avg_delay,
       avg(is_overdue) AS prior_overdue_rate,
       coalesce(stddev_samp(delay), 0) AS prior_volatility
FROM (SELECT row_number() OVER () AS row_no, * FROM joined_sales) AS sale
LEFT JOIN sale_orders AS known
  ON known.distributor_id = sale.distributor_id
 AND date - order_date > delay AND date > order_date
GROUP BY row_no, transaction_id, sale.order_id, sale.distributor_id, date
