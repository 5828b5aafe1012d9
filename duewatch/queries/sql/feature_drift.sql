-- uses: described_sales
WITH both_sides AS (
    SELECT true AS is_base, * FROM described_sales
    UNION ALL BY NAME
    SELECT false AS is_base, * FROM new_transactions),
numbers AS (
    SELECT is_base, field, coalesce(if(isnan(number), NULL, number), 0) AS number
    FROM both_sides UNPIVOT INCLUDE NULLS (number FOR field IN (
        discount_pct, total_value, gross_margin, quantity, price_to_cost_ratio, is_negative_margin,
        discount_x_margin, margin_pct, vendor_class, rolling_avg_delay, rolling_overdue_rate,
        payment_volatility, dist_txn_count, dist_avg_value, fulfillment_rate_pct,
        is_partial_delivery, qty_gap, transaction_value))),
edges AS (
    SELECT field, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS cuts
    FROM (SELECT field, list(number ORDER BY number) FILTER (is_base) AS sorted
          FROM numbers GROUP BY field)),
binned AS (
    SELECT is_base, field, len(list_filter(cuts, lambda edge: edge < number))::VARCHAR AS bin
    FROM numbers JOIN edges USING (field)
    UNION ALL
    SELECT is_base, field, coalesce(text, 'nan')
    FROM both_sides
    UNPIVOT INCLUDE NULLS (text FOR field IN (channel, region, category, transaction_type))),
shares AS (
    SELECT field,
           count(*) FILTER (is_base) / (SELECT nullif(count(*), 0) FROM described_sales) AS b,
           count(*) FILTER (NOT is_base) / (SELECT nullif(count(*), 0) FROM new_transactions) AS c
    FROM binned
    GROUP BY field, bin)
SELECT field,
       sum((greatest(c, 1e-6) - greatest(b, 1e-6)) * ln(greatest(c, 1e-6) / greatest(b, 1e-6)))
           FILTER (b + c IS NOT NULL) AS psi
FROM shares
GROUP BY field
