-- uses: cases_by_model
SELECT model, coalesce(avg(precision) FILTER (overdue_flag = 1), 0) AS pr_auc,
       avg(overdue_flag) AS base_rate
FROM (SELECT *, avg(overdue_flag) OVER (PARTITION BY model ORDER BY score DESC) AS precision
      FROM cases_by_model)
GROUP BY model
