-- uses: described_sales
SELECT transaction_id, order_id, fulfillment_rate_pct, is_partial_delivery, qty_gap,
       transaction_value
FROM described_sales
