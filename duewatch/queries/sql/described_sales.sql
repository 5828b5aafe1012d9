-- uses: joined_sales, distributor_profile, sku_risk_classes
SELECT joined_sales.* REPLACE (
           coalesce(fulfillment_rate_pct, 100) AS fulfillment_rate_pct,
           coalesce(is_partial_delivery, false)::INT AS is_partial_delivery,
           coalesce(transaction_value, total_value) AS transaction_value),
       coalesce(p.rolling_avg_delay, median(p.rolling_avg_delay) OVER ()) AS rolling_avg_delay,
       coalesce(p.rolling_overdue_rate, median(p.rolling_overdue_rate) OVER ())
           AS rolling_overdue_rate,
       coalesce(p.payment_volatility, median(p.payment_volatility) OVER ()) AS payment_volatility,
       coalesce(p.dist_txn_count, median(p.dist_txn_count::DOUBLE) OVER ()) AS dist_txn_count,
       coalesce(p.dist_avg_value, median(p.dist_avg_value) OVER ()) AS dist_avg_value,
       coalesce(vendor_class, 0) AS vendor_class,
       coalesce(gross_margin / nullif(total_value, 0), 0) AS margin_pct,
       coalesce(selling_price / nullif(unit_cost, 0), 1) AS price_to_cost_ratio,
       CASE WHEN gross_margin < 0 THEN 1 ELSE 0 END AS is_negative_margin,
       discount_pct * margin_pct AS discount_x_margin,
       coalesce(qty_ordered, 0) - coalesce(qty_delivered, 0) AS qty_gap,
       p.rolling_avg_delay IS NULL OR p.dist_avg_value IS NULL AS imputed
FROM joined_sales
LEFT JOIN distributor_profile AS p USING (distributor_id)
LEFT JOIN sku_risk_classes USING (sku_id)
