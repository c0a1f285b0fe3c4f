WITH marked AS (
    SELECT *, category IN ('Informática', 'Telefonia', 'Áudio e Vídeo') AS tech, our_price > competitor_avg AS dear
    FROM gold_price_position
), passing AS (
    SELECT 'tech' AS selection, * FROM marked WHERE tech
    UNION ALL SELECT 'dear', * FROM marked WHERE dear
    UNION ALL SELECT 'dear_tech', * FROM marked WHERE dear AND tech
)
SELECT selection, count(product_id) AS products_monitored,
       count(*) FILTER (our_price > competitor_max AND NOT has_suspicious_quote) AS confirmed_dearest,
       coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue,
       count(*) FILTER (has_suspicious_quote) AS suspicious_products
FROM unnest(['tech', 'dear', 'dear_tech']) AS selections (selection)
LEFT JOIN passing USING (selection)
GROUP BY selection
