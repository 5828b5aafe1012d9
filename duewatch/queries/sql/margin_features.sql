-- uses: labelled_sales
SELECT transaction_id, sku_id,
       coalesce(gross_margin / nullif(total_value, 0), 0) AS margin_pct,
       coalesce(selling_price / nullif(unit_cost, 0), 1) AS price_to_cost_ratio,
       CASE WHEN gross_margin < 0 THEN 1 ELSE 0 END AS is_negative_margin,
       discount_pct * margin_pct AS discount_x_margin
FROM labelled_sales
