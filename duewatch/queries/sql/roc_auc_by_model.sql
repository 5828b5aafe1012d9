-- uses: cases_by_model
-- The area follows from the mean rank of the overdue cases, ties sharing the mean of their ranks.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model, part ORDER BY score)
              + (count(*) OVER (PARTITION BY model, part, score) - 1) / 2 AS mid_rank
    FROM (SELECT *, unnest([fold, -1]) AS part FROM cases_by_model)),
areas AS (
    SELECT model, part, count(*) AS n, sum(overdue_flag)::BIGINT AS k,
           (avg(mid_rank) FILTER (overdue_flag = 1) - (k + 1) / 2) / nullif(n - k, 0) AS area
    FROM ranked
    GROUP BY model, part)
SELECT model, max(n) AS case_count, max(k) AS overdue_count,
       max(area) FILTER (part = -1) AS roc_auc,
       avg(area) FILTER (part >= 0) AS fold_mean,
       stddev_pop(area) FILTER (part >= 0) AS fold_std
FROM areas
GROUP BY model
