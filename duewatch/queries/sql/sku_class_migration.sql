-- uses: labelled_sales
WITH quarterly AS (
    SELECT sku_id, date_trunc('quarter', date)::DATE AS quarter_start,
           CASE WHEN 10 * sum(overdue_flag) <= count(*) THEN 0
                WHEN 4 * sum(overdue_flag) <= count(*) THEN 1
                WHEN 2 * sum(overdue_flag) <= count(*) THEN 2 ELSE 3 END AS class
    FROM labelled_sales
    WHERE sku_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL)
SELECT this.quarter_start, coalesce(prior.class, -1) AS from_class, this.class AS to_class,
       count(*) AS sku_count
FROM quarterly AS this
LEFT JOIN quarterly AS prior
  ON prior.sku_id = this.sku_id AND prior.quarter_start + INTERVAL 3 MONTH = this.quarter_start
GROUP BY ALL
