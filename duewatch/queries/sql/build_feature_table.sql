-- uses: described_sales
SELECT * EXCLUDE (imputed),
       (dense_rank() OVER (ORDER BY channel) - 1)::INT AS channel_enc,
       (dense_rank() OVER (ORDER BY region) - 1)::INT AS region_enc,
       (dense_rank() OVER (ORDER BY coalesce(category, 'nan')) - 1)::INT AS category_enc,
       (dense_rank() OVER (ORDER BY transaction_type) - 1)::INT AS transaction_type_enc
FROM described_sales
