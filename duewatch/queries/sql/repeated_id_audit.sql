WITH postings AS (
    SELECT transaction_id, date, sku_id, transaction_type, channel, region, category, quantity,
           payment_status, reference_id, remarks,
           list_transform(
               [unit_cost, selling_price, total_value, gross_margin, discount_pct, days_to_payment],
               lambda number: if(isnan(number), NULL, number) + 0) AS numbers
    FROM financial_tracking),
order_rows AS (
    SELECT order_id, order_date, sku_id, channel, region, distributor_id, is_partial_delivery,
           payment_status, transaction_type,
           list_transform(
               [qty_ordered, qty_delivered, fulfillment_rate_pct, unit_cost, selling_price_per_unit,
                discount_pct, total_revenue, gross_margin, days_to_payment],
               lambda number: if(isnan(number), NULL, number) + 0) AS numbers
    FROM sales_transactions)
SELECT 'financial_tracking' AS table_name, transaction_id AS repeated_id, count(*) AS row_count,
       count(DISTINCT postings) AS version_count
FROM postings
GROUP BY transaction_id HAVING count(transaction_id) > 1
UNION ALL
SELECT 'sales_transactions', order_id, count(*), count(DISTINCT order_rows)
FROM order_rows
GROUP BY order_id HAVING count(order_id) > 1
