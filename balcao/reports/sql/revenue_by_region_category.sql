SELECT *, revenue / sum(revenue) OVER (PARTITION BY region) AS share_of_region,
       row_number() OVER (PARTITION BY region ORDER BY revenue DESC, category) AS rank_in_region
FROM (
    SELECT region, category, count(*) AS sale_count, sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM gold_sales_detail
    GROUP BY region, category
)
