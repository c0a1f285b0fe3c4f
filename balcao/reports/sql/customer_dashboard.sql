WITH totals AS (
    SELECT count(*) AS n, count(*) FILTER (segment = 'VIP') AS vips, (100 * sum(avg_ticket))::BIGINT AS tickets,
           (100 * sum(revenue))::HUGEINT AS cents, (100 * sum(if(segment = 'VIP', revenue, 0)))::HUGEINT AS vip_cents
    FROM gold_customer_segments
), by_segment AS (
    SELECT segment, count(*) AS n, sum(revenue)::DECIMAL(18, 2) AS revenue,
           list_position(['VIP', 'TOP_TIER', 'REGULAR'], segment) AS place
    FROM gold_customer_segments
    GROUP BY segment
)
SELECT widget, label, value::DECIMAL(24, 6) AS value, sort_order::INT AS sort_order
FROM (
    SELECT 'customer_count' AS widget, 'all' AS label, n AS value, 1 AS sort_order FROM totals
    UNION ALL SELECT 'vip_count', 'all', vips, 1 FROM totals
    UNION ALL SELECT 'avg_ticket', 'all', (20000 * tickets + n) // (2 * n) * 0.000001, 1 FROM totals
    UNION ALL SELECT 'vip_revenue_share', 'all',
                     ((2000000 * vip_cents + cents) // nullif(2 * cents, 0))::BIGINT * 0.000001, 1 FROM totals
    UNION ALL SELECT 'customers_by_segment', segment, n, place FROM by_segment
    UNION ALL SELECT 'revenue_by_segment', segment, revenue, place FROM by_segment
    UNION ALL SELECT 'revenue_by_region', region, sum(revenue)::DECIMAL(18, 2),
                     row_number() OVER (ORDER BY sum(revenue) DESC, region)
              FROM gold_customer_segments GROUP BY region
)
