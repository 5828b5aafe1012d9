-- uses: labelled_sales
SELECT channel, region, category,
       count(*) AS sale_count,
       sum(overdue_flag)::BIGINT AS overdue_count,
       avg(overdue_flag) AS overdue_rate,
       coalesce(sum(total_value) FILTER (overdue_flag = 1), 0) AS overdue_value
FROM (SELECT * REPLACE (coalesce(category, 'nan') AS category) FROM labelled_sales)
GROUP BY CUBE (channel, region, category)
HAVING count(*) > 0
