WITH per_product AS (
    SELECT product_id, category,
           coalesce(sum(revenue) FILTER (sale_date < DATE '2025-12-13'), 0) AS before,
           coalesce(sum(revenue) FILTER (sale_date >= DATE '2025-12-13'), 0) AS after,
           sum(quantity) FILTER (sale_date < DATE '2025-12-13') AS units_before,
           sum(quantity) FILTER (sale_date >= DATE '2025-12-13') AS units_after,
           (((200 * before)::HUGEINT * units_after + units_before) // (2 * units_before))::BIGINT * 0.01 AS at_old_price
    FROM gold_sales_detail
    WHERE sale_date BETWEEN DATE '2025-11-13' AND DATE '2026-01-11'
    GROUP BY product_id, category
)
SELECT category, sum(before)::DECIMAL(18, 2) AS previous_revenue,
       coalesce(sum(at_old_price - before), 0)::DECIMAL(18, 2) AS volume_effect,
       coalesce(sum(after - at_old_price), 0)::DECIMAL(18, 2) AS price_effect,
       sum(if(before = 0, after, 0))::DECIMAL(18, 2) AS gained_products_effect,
       sum(if(after = 0, -before, 0))::DECIMAL(18, 2) AS lost_products_effect,
       sum(after)::DECIMAL(18, 2) AS current_revenue
FROM per_product
GROUP BY category
