-- uses: cases_by_model
SELECT model, threshold_pct, threshold,
       count(*) FILTER (score >= threshold AND overdue_flag = 1) AS tp,
       count(*) FILTER (score >= threshold AND overdue_flag = 0) AS fp,
       count(*) FILTER (score < threshold AND overdue_flag = 1) AS fn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM cases_by_model,
     (SELECT range::INT AS threshold_pct, range / 100 AS threshold FROM range(10, 90))
GROUP BY model, threshold_pct, threshold
