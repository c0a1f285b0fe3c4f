WITH sales AS (
    SELECT *, sale_date BETWEEN DATE '2025-12-13' AND DATE '2026-01-11' AS one, channel = 'ecommerce' AS two
    FROM accepted_sales
), customers AS (
    SELECT *, segment <> 'REGULAR' AS one, region IN ('Sudeste', 'Sul') AS two FROM gold_customer_segments
), products AS (
    SELECT *, category IN ('Informática', 'Telefonia') AS one, price_class = 'MAIS_CARO_QUE_TODOS' AS two
    FROM gold_price_position
)
SELECT field, value, count(*) FILTER (other) AS matching_rows, coalesce(bool_or(own), false) AS selected
FROM (
    SELECT 'sale_date' AS field, sale_date::VARCHAR AS value, one AS own, two AS other FROM sales
    UNION ALL SELECT 'channel', channel, two, one FROM sales
    UNION ALL SELECT 'segment', segment, one, two FROM customers
    UNION ALL SELECT 'region', region, two, one FROM customers
    UNION ALL SELECT 'category', category, one, two FROM products
    UNION ALL SELECT 'price_class', price_class, two, one FROM products
)
GROUP BY field, value
