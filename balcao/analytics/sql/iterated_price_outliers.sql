WITH RECURSIVE passes (category, step, outlier_limit, highest) AS (
    SELECT category, 0, avg(unit_price) + 3 * stddev_samp(unit_price), max(unit_price)
    FROM gold_sales_detail
    GROUP BY category
    UNION ALL
    SELECT category, step + 1, avg(unit_price) + 3 * stddev_samp(unit_price), max(unit_price)
    FROM passes
    JOIN gold_sales_detail USING (category)
    WHERE highest > outlier_limit AND unit_price <= outlier_limit
    GROUP BY category, step
)
SELECT category, count(*) AS sale_count, step AS rounds, outlier_limit,
       count(*) FILTER (unit_price > highest) AS outlier_count,
       sum(if(unit_price > highest, revenue, 0))::DECIMAL(18, 2) AS outlier_revenue
FROM passes
JOIN gold_sales_detail USING (category)
WHERE NOT coalesce(highest > outlier_limit, false)
GROUP BY category, step, outlier_limit
