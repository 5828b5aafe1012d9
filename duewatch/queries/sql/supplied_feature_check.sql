WITH checkable AS (
    SELECT *, coalesce(gross_margin / nullif(total_value, 0), 0) AS margin
    FROM new_transactions
    WHERE NOT isnan(gross_margin) AND NOT isnan(total_value))
SELECT *
FROM (SELECT transaction_id,
             unnest(['margin_pct', 'is_negative_margin', 'discount_x_margin']) AS field,
             unnest([margin_pct, is_negative_margin, discount_x_margin]) AS supplied,
             unnest([margin, (gross_margin < 0)::INT, discount_pct * margin]) AS expected
      FROM checkable)
WHERE abs(supplied - expected) > 0.001 AND NOT isnan(supplied - expected)
