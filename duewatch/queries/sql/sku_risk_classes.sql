-- uses: joined_sales
SELECT sku_id,
       count(*) AS row_count,
       sum(overdue_flag)::BIGINT AS overdue_count,
       overdue_count / row_count AS sku_overdue_rate,
       CASE WHEN 10 * overdue_count <= row_count THEN 0
            WHEN 4 * overdue_count <= row_count THEN 1
            WHEN 2 * overdue_count <= row_count THEN 2 ELSE 3 END AS vendor_class
FROM joined_sales
WHERE sku_id IS NOT NULL
GROUP BY sku_id
