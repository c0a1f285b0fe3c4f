SELECT *, (SELECT count(*) FROM raw_sales) AS row_count
FROM (
    SELECT 'duplicate_id' AS problem, count(sale_id) AS problem_count
    FROM (SELECT sale_id FROM raw_sales GROUP BY sale_id HAVING count(*) > 1)
    UNION ALL SELECT 'quantity_not_positive', count(*) FROM raw_sales WHERE quantity <= 0
    UNION ALL SELECT 'price_not_positive', count(*) FROM raw_sales WHERE unit_price <= 0
    UNION ALL SELECT 'future_date', count(*) FROM raw_sales WHERE sold_at >= TIMESTAMP '2026-01-12'
    UNION ALL SELECT 'too_old', count(*) FROM raw_sales WHERE sold_at < TIMESTAMP '2020-01-01'
    UNION ALL SELECT 'invalid_channel', count(*) FROM raw_sales WHERE channel NOT IN ('ecommerce', 'loja_fisica')
)
