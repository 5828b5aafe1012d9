SELECT field, coalesce(text, 'nan') AS field_value, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM new_transactions) AS row_share
FROM (SELECT unnest(['channel', 'region', 'category', 'transaction_type']) AS field,
             unnest([channel, region, category, transaction_type]) AS text,
             unnest([channel_values, region_values, category_values, transaction_type_values])
                 AS known
      FROM new_transactions, model_bundle)
WHERE NOT list_contains(known, coalesce(text, 'nan'))
GROUP BY 1, 2
