-- The figures that answer the benchmark questions, without the queries that are shown beside them.
SELECT question_id, position::INT AS position, label::VARCHAR AS label, value::DOUBLE AS value
FROM (
    SELECT unnest([1, 2, 3, 4, 5]) AS question_id, 1 AS position, NULL AS label, unnest([
        coalesce(sum(revenue) FILTER (state = 'SP'), 0),
        coalesce(sum(revenue) FILTER (sale_date BETWEEN '2025-12-13' AND '2026-01-11'), 0),
        coalesce(sum(revenue) FILTER (isodow(sale_date) <= 5), 0),
        coalesce(sum(revenue) FILTER (category IN ('Informática', 'Telefonia')), 0),
        coalesce(sum(revenue) FILTER (sale_date BETWEEN '2025-11-01' AND '2025-12-31'), 0)
    ])::DOUBLE AS value
    FROM gold_sales_detail
    UNION ALL SELECT 6, 1, NULL, count(*) FROM gold_product_ranking
    UNION ALL SELECT 7, 1, NULL, 100 * sum(if(segment = 'VIP', revenue, 0)) / nullif(sum(revenue), 0)
              FROM gold_customer_segments
    UNION ALL SELECT 8, revenue_rank, customer_id, revenue FROM gold_customer_segments WHERE revenue_rank <= 5
    UNION ALL (SELECT 9, 1, product_id, our_price FROM gold_price_position ORDER BY our_price DESC, product_id LIMIT 1)
)
