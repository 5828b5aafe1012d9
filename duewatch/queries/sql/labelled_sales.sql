SELECT * REPLACE (
           coalesce(channel, 'Unknown') AS channel,
           coalesce(region, 'Unknown') AS region,
           if(isnan(unit_cost), NULL, unit_cost) AS unit_cost,
           if(isnan(selling_price), NULL, selling_price) AS selling_price,
           if(isnan(total_value), NULL, total_value) AS total_value,
           if(isnan(gross_margin), NULL, gross_margin) AS gross_margin,
           if(isnan(discount_pct), NULL, discount_pct) AS discount_pct,
           if(isnan(days_to_payment), NULL, days_to_payment) AS days_to_payment),
       CASE WHEN if(isnan(days_to_payment), NULL, days_to_payment) > 60
                 OR payment_status = 'WRITTEN_OFF'
            THEN 1 ELSE 0 END AS overdue_flag
FROM financial_tracking
WHERE transaction_type = 'SALE' AND quantity > 0
