-- uses: labelled_sales
SELECT *, sale_count / sum(sale_count) OVER (PARTITION BY sale_month) AS share_of_month
FROM (SELECT date_trunc('month', date)::DATE AS sale_month,
             CASE WHEN days_to_payment > 60 THEN 'late'
                  WHEN payment_status = 'WRITTEN_OFF' THEN 'written_off'
                  WHEN payment_status ~ '(?i) *written(_|[ -]+)off *' THEN 'misspelt_write_off'
                  WHEN payment_status ~ '(?i) *pending *' THEN 'still_open'
                  WHEN days_to_payment IS NULL THEN 'no_days'
                  WHEN payment_status ~ '(?i) *paid *' THEN 'paid_in_time'
                  ELSE 'unknown_status' END AS basis,
             overdue_flag, count(*) AS sale_count
      FROM labelled_sales
      GROUP BY ALL)
