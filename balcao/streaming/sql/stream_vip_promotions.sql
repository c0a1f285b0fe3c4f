WITH counted AS (
    SELECT * FROM usable_sales_records ANTI JOIN accepted_sales USING (sale_id)
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at, record_id) = 1
), running AS (
    SELECT customer_id, segment AS start_segment, customer.revenue AS start_revenue, sale_id,
           received_at AS promoted_at,
           (customer.revenue + sum(counted.revenue) OVER in_order)::DECIMAL(18, 2) AS revenue_at_promotion
    FROM counted
    JOIN gold_customer_segments AS customer USING (customer_id)
    WHERE segment <> 'VIP'
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY received_at, record_id)
)
SELECT * FROM running
WHERE revenue_at_promotion >= 22000
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY revenue_at_promotion) = 1
