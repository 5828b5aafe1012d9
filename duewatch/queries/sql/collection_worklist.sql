-- uses: open_sales
SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY value_at_risk DESC, transaction_id)::INT
           AS list_rank,
       transaction_id, total_value, risk_score, risk_band, value_at_risk
FROM (FROM open_sales
      QUALIFY row_number() OVER (
          PARTITION BY region, transaction_id ORDER BY value_at_risk DESC, total_value DESC) = 1)
QUALIFY list_rank <= 50
