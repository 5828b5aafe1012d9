-- uses: labelled_sales
SELECT field, field_value,
       (row_number() OVER (PARTITION BY field ORDER BY field_value) - 1)::INT AS code,
       count(*) AS sale_count
FROM (SELECT unnest(['channel', 'region', 'category', 'transaction_type']) AS field,
             unnest([channel, region, coalesce(category, 'nan'), transaction_type]) AS field_value
      FROM labelled_sales)
GROUP BY field, field_value
