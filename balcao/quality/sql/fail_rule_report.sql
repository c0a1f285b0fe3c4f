SELECT 'silver_sales' AS table_name, rule_name, (SELECT count(*) FROM sale_candidates) AS checked_rows,
       (SELECT count(*) FROM rejected_sales WHERE contains(broken_rules, rule_name)) AS violations
FROM unnest(['sale_id_present', 'sold_at_present', 'customer_id_present', 'product_id_present', 'quantity_present',
             'unit_price_present', 'quantity_positive', 'unit_price_positive', 'channel_valid']) AS rules (rule_name)
UNION ALL SELECT 'silver_products', 'product_id_present', count(*), count(*) - count(product_id) FROM product_candidates
UNION ALL SELECT 'silver_products', 'current_price_positive', count(*), count(*) - count(*) FILTER (current_price > 0)
          FROM product_candidates
UNION ALL SELECT 'silver_customers', 'customer_id_present', count(*), count(*) - count(customer_id)
          FROM customer_candidates
UNION ALL SELECT 'silver_customers', 'region_present', count(*), count(*) - count(region) FROM customer_candidates
UNION ALL SELECT 'silver_competitor_prices', 'product_id_present', count(*), count(*) - count(product_id)
          FROM quote_candidates
UNION ALL SELECT 'silver_competitor_prices', 'competitor_price_positive', count(*),
                 count(*) - count(*) FILTER (competitor_price > 0)
          FROM quote_candidates
