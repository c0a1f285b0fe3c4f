SELECT product_id, revenue, row_number() OVER best_first AS revenue_rank,
       (sum(revenue) OVER best_first)::DECIMAL(18, 2) AS cumulative_revenue,
       CASE WHEN 100 * (cumulative_revenue - revenue) < 80 * sum(revenue) OVER () THEN 'A'
            WHEN 100 * (cumulative_revenue - revenue) < 95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM product_sales_totals
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
