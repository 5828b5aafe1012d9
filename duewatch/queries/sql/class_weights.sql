-- uses: joined_sales
WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (overdue_flag = 1) AS k, (n + 4) // 5 AS test_rows,
           k - (2 * test_rows * k + n) // nullif(2 * n, 0) AS overdue,
           n - test_rows - overdue AS on_time
    FROM joined_sales)
SELECT overdue_flag, train_rows,
       CASE overdue_flag WHEN 1 THEN on_time / train_rows ELSE 1 END AS subsampled_weight,
       greatest(on_time, overdue) / train_rows AS balanced_weight
FROM (SELECT *, unnest([0, 1]) AS overdue_flag, unnest([on_time, overdue]) AS train_rows FROM sizes)
WHERE train_rows > 0
