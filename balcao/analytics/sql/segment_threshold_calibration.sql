WITH ranked AS (
    SELECT *, count(*) OVER () AS n FROM gold_customer_segments
), thresholds AS (
    SELECT 1 AS tier, 'VIP' AS segment, revenue AS min_revenue FROM ranked WHERE revenue_rank = (2 * n + 9) // 10
    UNION ALL SELECT 2, 'TOP_TIER', revenue FROM ranked WHERE revenue_rank = (7 * n + 9) // 10
    UNION ALL SELECT 3, 'REGULAR', 0 FROM ranked WHERE revenue_rank = 1
), proposed AS (
    SELECT revenue, (SELECT min(tier) FROM thresholds WHERE revenue >= min_revenue) AS tier FROM ranked
)
SELECT segment, min_revenue, count(revenue) AS customer_count, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue,
       (SELECT count(*) FROM ranked WHERE ranked.segment = thresholds.segment) AS current_count
FROM thresholds
LEFT JOIN proposed USING (tier)
GROUP BY thresholds.segment, min_revenue
