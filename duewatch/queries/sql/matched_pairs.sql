-- uses: labelled_sales, sale_orders
SELECT transaction_id, sku_id, order_id, distributor_id, overdue_flag, is_overdue AS order_overdue,
       coalesce(qty_ordered, 0) - coalesce(qty_delivered, 0) AS qty_gap
FROM labelled_sales
JOIN sale_orders ON reference_id IS NOT DISTINCT FROM order_id
