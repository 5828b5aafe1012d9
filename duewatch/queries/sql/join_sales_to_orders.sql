-- uses: joined_sales
SELECT transaction_id, date, sku_id, reference_id, total_value, overdue_flag, order_id,
       distributor_id, qty_ordered, qty_delivered, fulfillment_rate_pct, is_partial_delivery,
       transaction_value
FROM joined_sales
