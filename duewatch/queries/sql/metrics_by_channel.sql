-- uses: cases_by_model
SELECT model, channel, count(*) AS case_count, sum(overdue_flag)::BIGINT AS overdue_count,
       (avg(mid_rank) FILTER (overdue_flag = 1) - (overdue_count + 1) / 2)
           / nullif(case_count - overdue_count, 0) AS roc_auc,
       coalesce(avg(overdue_flag) FILTER (score >= 0.5), 0) AS precision,
       coalesce(avg((score >= 0.5)::INT) FILTER (overdue_flag = 1), 0) AS recall
FROM (SELECT *, rank() OVER (PARTITION BY model, channel ORDER BY score)
                + (count(*) OVER (PARTITION BY model, channel, score) - 1) / 2 AS mid_rank
      FROM cases_by_model)
GROUP BY model, channel
