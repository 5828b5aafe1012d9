SELECT order_date, order_id, distributor_id,
       if(isnan(qty_ordered), NULL, qty_ordered) AS qty_ordered,
       if(isnan(qty_delivered), NULL, qty_delivered) AS qty_delivered,
       if(isnan(fulfillment_rate_pct), NULL, fulfillment_rate_pct) AS fulfillment_rate_pct,
       is_partial_delivery,
       CASE WHEN NOT isnan(selling_price_per_unit * qty_delivered)
            THEN selling_price_per_unit * qty_delivered END AS transaction_value,
       CASE WHEN if(isnan(days_to_payment), NULL, days_to_payment) > 60 THEN 1 ELSE 0 END AS is_overdue,
       if(isnan(days_to_payment), NULL, days_to_payment) AS delay
FROM sales_transactions
WHERE transaction_type = 'SALE'
