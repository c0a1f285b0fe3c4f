SELECT product_id, competitor, collected_at, competitor_price, valid_to, previous_price,
       (sign(move) * ((20000 * abs(move) + base) // (2 * base)) * 0.01)::DECIMAL(18, 2) AS change_pct
FROM (
    SELECT *, lead(collected_at) OVER in_time AS valid_to, lag(competitor_price) OVER in_time AS previous_price,
           (100 * previous_price)::BIGINT AS base, (100 * competitor_price)::BIGINT - base AS move
    FROM (
        SELECT product_id, competitor, collected_at, min(competitor_price) AS competitor_price
        FROM typed_quotes
        WHERE product_id IS NOT NULL AND competitor IS NOT NULL AND collected_at IS NOT NULL AND competitor_price > 0
        GROUP BY ALL
    )
    WINDOW in_time AS (PARTITION BY product_id, competitor ORDER BY collected_at)
)
