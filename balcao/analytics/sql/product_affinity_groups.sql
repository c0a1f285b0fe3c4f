WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM basket_pairs
    WHERE 20 * pair_baskets >= greatest(baskets_a, baskets_b)
), reach (origin, product_id) AS (
    -- Only a product that is smaller than all its neighbours can name a group.
    SELECT here, here FROM links GROUP BY here HAVING here < min(there)
    UNION
    SELECT origin, there FROM reach JOIN links ON here = product_id WHERE there > origin
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (sum(revenue) OVER (PARTITION BY group_id))::DECIMAL(18, 2) AS group_revenue
FROM (SELECT product_id, min(origin) AS group_id FROM reach GROUP BY product_id)
JOIN product_sales_totals USING (product_id)
