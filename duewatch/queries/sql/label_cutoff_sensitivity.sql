-- uses: labelled_sales
WITH judged AS (
    SELECT cutoff_days, quantity, total_value,
           coalesce(days_to_payment > cutoff_days, false) AS late,
           late OR payment_status = 'WRITTEN_OFF' AS overdue
    FROM (VALUES (30), (45), (60), (75), (90)) AS cutoffs (cutoff_days)
    LEFT JOIN labelled_sales ON true)
SELECT cutoff_days,
       count(quantity) AS sale_count,
       count(*) FILTER (overdue) AS overdue_count,
       count(*) FILTER (overdue AND NOT late) AS written_off_only,
       overdue_count / nullif(sale_count, 0) AS overdue_rate,
       coalesce(sum(total_value) FILTER (overdue), 0) AS overdue_value
FROM judged
GROUP BY cutoff_days
