WITH passing AS (
    SELECT 'south' AS selection, * FROM gold_customer_segments WHERE region IN ('Sudeste', 'Sul')
    UNION ALL SELECT 'upper_north', * FROM gold_customer_segments
              WHERE segment <> 'REGULAR' AND region IN ('Norte', 'Nordeste')
    UNION ALL SELECT 'regular', * FROM gold_customer_segments WHERE segment = 'REGULAR'
), company AS (
    SELECT sum(if(segment = 'VIP', revenue, 0)) / nullif(sum(revenue), 0) AS vip_share FROM gold_customer_segments
)
SELECT selection, count(customer_id) AS customer_count, count(*) FILTER (segment = 'VIP') AS vip_count,
       avg(avg_ticket) AS avg_ticket, if(customer_count > 0, (SELECT vip_share FROM company), NULL) AS vip_revenue_share
FROM unnest(['south', 'upper_north', 'regular']) AS selections (selection)
LEFT JOIN passing USING (selection)
GROUP BY selection
