-- uses: labelled_sales, sale_orders
WITH per_sale AS (
    SELECT date, reference_id, count(is_overdue) AS matches, count(*) AS joined,
           count(*) - count(distributor_id) AS anonymous
    FROM (SELECT row_number() OVER () AS row_no, * FROM labelled_sales)
    LEFT JOIN sale_orders ON reference_id IS NOT DISTINCT FROM order_id
    GROUP BY row_no, date, reference_id)
SELECT date_trunc('month', date)::DATE AS sale_month,
       CASE WHEN reference_id IS NULL THEN 'no_reference'
            WHEN matches > 1 THEN 'many_orders'
            WHEN matches = 1 THEN 'one_order'
            WHEN reference_id IN (SELECT order_id FROM sales_transactions) THEN 'not_a_sale'
            ELSE 'no_order' END AS outcome,
       count(*) AS sale_count,
       sum(joined)::BIGINT AS joined_rows,
       sum(anonymous)::BIGINT AS rows_without_distributor
FROM per_sale
GROUP BY 1, 2
