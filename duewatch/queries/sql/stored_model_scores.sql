-- The rows of a relation called unscored, with their codes, probability and band.
WITH coded AS (
    SELECT unscored.*, row_number() OVER () AS row_no,
           list_position(channel_values, coalesce(channel, 'nan')) - 1 AS channel_enc,
           list_position(region_values, coalesce(region, 'nan')) - 1 AS region_enc,
           list_position(category_values, coalesce(category, 'nan')) - 1 AS category_enc,
           list_position(transaction_type_values, coalesce(transaction_type, 'nan')) - 1
               AS transaction_type_enc
    FROM unscored, model_bundle),
inputs AS (
    SELECT row_no,
           list(coalesce(if(isnan(number), NULL, number), 0)
                ORDER BY list_position(feature_names, name)) AS x
    FROM (FROM coded
          WHERE channel_enc + region_enc + category_enc + transaction_type_enc IS NOT NULL)
         UNPIVOT INCLUDE NULLS (number FOR name IN (
             discount_pct, total_value, gross_margin, quantity, price_to_cost_ratio,
             is_negative_margin, discount_x_margin, margin_pct, channel_enc, region_enc,
             category_enc, transaction_type_enc, vendor_class, rolling_avg_delay,
             rolling_overdue_rate, payment_volatility, dist_txn_count, dist_avg_value,
             fulfillment_rate_pct, is_partial_delivery, qty_gap, transaction_value)),
         model_bundle
    GROUP BY row_no),
trees AS (
    SELECT list_transform(split_features, lambda name: list_position(feature_names, name)) AS f,
           split_borders AS b, leaf_values
    FROM model_trees, model_bundle),
leaf_sums AS (
    SELECT row_no,
           sum(leaf_values[1 + (x[f[1]] > b[1])::INT + 2 * (x[f[2]] > b[2])::INT
                           + 4 * (x[f[3]] > b[3])::INT + 8 * (x[f[4]] > b[4])::INT
                           + 16 * (x[f[5]] > b[5])::INT + 32 * (x[f[6]] > b[6])::INT]) AS leaf_sum
    FROM inputs, trees
    GROUP BY row_no)
SELECT coded.* EXCLUDE (row_no),
       1 / (1 + exp(-calibration_slope / (1 + exp(-base_margin - leaf_sum))
                    - calibration_intercept)) AS probability,
       CASE WHEN probability >= 0.75 THEN 'Very High' WHEN probability >= 0.5 THEN 'High'
            WHEN probability >= threshold THEN 'Medium' WHEN probability >= 0 THEN 'Low'
            END AS risk_band
FROM coded LEFT JOIN leaf_sums USING (row_no), model_bundle
