-- uses: scored_sales
SELECT *, overdue_count / nullif(sum(overdue_count) OVER (PARTITION BY sale_month), 0)
              AS share_of_overdue
FROM (SELECT date_trunc('month', date)::DATE AS sale_month,
             coalesce(risk_band, 'Unscored') AS risk_band,
             count(*) AS row_count, sum(overdue_flag)::BIGINT AS overdue_count,
             avg(overdue_flag) AS overdue_rate, avg(risk_score) AS avg_score
      FROM scored_sales
      GROUP BY 1, 2)
