-- uses: sale_orders
SELECT rank() OVER (ORDER BY order_date NULLS LAST, order_id NULLS LAST) AS sort_rank,
       * EXCLUDE (delay)
FROM sale_orders
ORDER BY sort_rank
