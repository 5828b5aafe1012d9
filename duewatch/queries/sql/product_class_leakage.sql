-- uses: labelled_sales, sale_orders
WITH pairs AS (
    SELECT sale_no, sku_id, overdue_flag
    FROM (SELECT *, row_number() OVER () AS sale_no FROM labelled_sales WHERE sku_id IS NOT NULL)
    LEFT JOIN sale_orders ON reference_id IS NOT DISTINCT FROM order_id),
rates AS (
    SELECT overdue_flag,
           avg(overdue_flag) OVER (PARTITION BY sku_id) AS all_sales,
           avg(overdue_flag) OVER (
               PARTITION BY sku_id ORDER BY sale_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS other_sales
    FROM pairs)
SELECT classed_on,
       CASE WHEN rate > 0.5 THEN 3 WHEN rate > 0.25 THEN 2 WHEN rate > 0.1 THEN 1
            ELSE 0 END AS vendor_class,
       count(*) AS row_count, sum(overdue_flag)::BIGINT AS overdue_count,
       avg(overdue_flag) AS overdue_rate
FROM (SELECT overdue_flag, unnest(['all_sales', 'other_sales']) AS classed_on,
             unnest([all_sales, other_sales]) AS rate
      FROM rates)
GROUP BY ALL
