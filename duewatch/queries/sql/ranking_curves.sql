-- uses: cases_by_model
SELECT *, tp / nullif(max(tp) OVER (PARTITION BY model), 0) AS recall,
       fp / nullif(max(fp) OVER (PARTITION BY model), 0) AS false_positive_rate,
       tp / (tp + fp) AS precision
FROM (SELECT DISTINCT model, score,
             sum(overdue_flag) OVER from_the_top::BIGINT AS tp,
             sum(1 - overdue_flag) OVER from_the_top::BIGINT AS fp
      FROM cases_by_model
      WINDOW from_the_top AS (PARTITION BY model ORDER BY score DESC))
