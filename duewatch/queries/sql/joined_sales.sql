-- uses: labelled_sales, sale_orders
SELECT labelled_sales.*, sale_orders.* EXCLUDE (order_date, is_overdue, delay)
FROM labelled_sales
LEFT JOIN sale_orders ON reference_id IS NOT DISTINCT FROM order_id
