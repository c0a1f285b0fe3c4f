WITH recent AS (
    SELECT * FROM gold_sales_detail WHERE sale_date BETWEEN DATE '2025-12-13' AND DATE '2026-01-11'
), passing AS (
    SELECT 'all' AS selection, * FROM gold_sales_detail
    UNION ALL SELECT 'period', * FROM recent
    UNION ALL SELECT 'store', * FROM recent WHERE channel = 'loja_fisica'
    UNION ALL SELECT 'focus', * FROM recent
              WHERE region IN ('Sudeste', 'Sul') AND segment IN ('VIP', 'TOP_TIER')
                AND category IN ('Informática', 'Telefonia', 'Áudio e Vídeo')
    UNION ALL SELECT 'no_brand', * FROM gold_sales_detail WHERE brand = 'Não cadastrado'
)
SELECT selection, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue, count(sale_id) AS sale_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       (((200 * sum(revenue))::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(18, 2) AS avg_ticket,
       count(*) FILTER (channel = 'ecommerce') AS online_sale_count
FROM unnest(['all', 'period', 'store', 'focus', 'no_brand']) AS selections (selection)
LEFT JOIN passing USING (selection)
GROUP BY selection
