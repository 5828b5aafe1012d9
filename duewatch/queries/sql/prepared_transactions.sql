SELECT * REPLACE (
    if(isnan(discount_pct), NULL, discount_pct) AS discount_pct,
    if(isnan(total_value), NULL, total_value) AS total_value,
    if(isnan(gross_margin), NULL, gross_margin) AS gross_margin,
    if(isnan(price_to_cost_ratio), NULL, price_to_cost_ratio) AS price_to_cost_ratio,
    if(isnan(discount_x_margin), NULL, discount_x_margin) AS discount_x_margin,
    if(isnan(margin_pct), NULL, margin_pct) AS margin_pct,
    if(isnan(rolling_avg_delay), NULL, rolling_avg_delay) AS rolling_avg_delay,
    if(isnan(rolling_overdue_rate), NULL, rolling_overdue_rate) AS rolling_overdue_rate,
    if(isnan(payment_volatility), NULL, payment_volatility) AS payment_volatility,
    if(isnan(dist_avg_value), NULL, dist_avg_value) AS dist_avg_value,
    if(isnan(fulfillment_rate_pct), NULL, fulfillment_rate_pct) AS fulfillment_rate_pct,
    if(isnan(qty_gap), NULL, qty_gap) AS qty_gap,
    if(isnan(transaction_value), NULL, transaction_value) AS transaction_value)
FROM new_transactions
