-- uses: cases_by_model
WITH placed AS (
    SELECT *, 10 * (row_number() OVER (PARTITION BY model ORDER BY score DESC, case_id) - 1)
              // count(*) OVER (PARTITION BY model) + 1 AS decile
    FROM cases_by_model)
SELECT model, decile::INT AS decile, count(*) AS case_count,
       sum(overdue_flag)::BIGINT AS overdue_count, min(score) AS min_score,
       sum(sum(overdue_flag)) OVER (PARTITION BY model ORDER BY decile)
           / (SELECT nullif(sum(overdue_flag), 0) FROM past_predictions) AS caught_share,
       avg(overdue_flag) / (SELECT nullif(avg(overdue_flag), 0) FROM past_predictions) AS lift
FROM placed
GROUP BY model, decile
