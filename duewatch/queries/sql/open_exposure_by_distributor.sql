-- uses: open_sales
SELECT distributor_id, count(*) AS open_sales, sum(total_value) AS open_value,
       sum(value_at_risk) AS expected_overdue_value,
       coalesce(sum(total_value) FILTER (risk_band IN ('High', 'Very High')), 0) AS high_risk_value
FROM (FROM open_sales
      QUALIFY row_number() OVER (
          PARTITION BY transaction_id
          ORDER BY risk_score DESC, total_value DESC, distributor_id NULLS LAST) = 1)
GROUP BY distributor_id
