-- uses: cases_by_model
SELECT model, len(list_filter(range(1, 10), lambda k: k / 10 <= score))::INT AS score_bin,
       count(*) AS case_count, avg(score) AS mean_probability, avg(overdue_flag) AS overdue_rate,
       avg((score - overdue_flag) ** 2) AS brier
FROM cases_by_model
GROUP BY 1, 2
