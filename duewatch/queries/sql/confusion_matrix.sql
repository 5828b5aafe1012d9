-- uses: cases_by_model
SELECT model, actual, predicted,
       count(*) FILTER (overdue_flag = actual AND (score >= 0.5)::INT = predicted) AS case_count
FROM cases_by_model, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (actual, predicted)
GROUP BY ALL
