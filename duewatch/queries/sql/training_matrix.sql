-- uses: build_feature_table
SELECT transaction_id, order_id, overdue_flag,
       list_transform(
           [discount_pct, total_value, gross_margin, quantity, price_to_cost_ratio,
            is_negative_margin, discount_x_margin, margin_pct, channel_enc, region_enc,
            category_enc, transaction_type_enc, vendor_class, rolling_avg_delay,
            rolling_overdue_rate, payment_volatility, dist_txn_count, dist_avg_value,
            fulfillment_rate_pct, is_partial_delivery, qty_gap, transaction_value],
           lambda feature: coalesce(feature, 0)) AS features
FROM build_feature_table
