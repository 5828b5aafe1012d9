-- uses: joined_sales
SELECT count(*) AS row_count,
       (SELECT count(*)::INT + 23 FROM (DESCRIBE financial_tracking)) AS column_count,
       count(*) FILTER (overdue_flag = 1) AS overdue_count,
       100 * avg(overdue_flag) AS overdue_pct
FROM joined_sales
