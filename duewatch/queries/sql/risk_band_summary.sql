-- uses: scored_sales
SELECT risk_band, count(*) AS count, sum(overdue_flag)::BIGINT AS actual_overdue,
       round_even(avg(overdue_flag) * 10000, 0) / 10000 AS overdue_rate,
       round_even(avg(risk_score) * 10000, 0) / 10000 AS avg_score
FROM scored_sales
WHERE risk_band IS NOT NULL
GROUP BY risk_band
ORDER BY risk_band
