SELECT *, concat_ws(',',
    if(sale_id IS NULL, 'sale_id_present', NULL),
    if(sold_at IS NULL, 'sold_at_present', NULL),
    if(customer_id IS NULL, 'customer_id_present', NULL),
    if(product_id IS NULL, 'product_id_present', NULL),
    if(quantity IS NULL, 'quantity_present', NULL),
    if(unit_price IS NULL, 'unit_price_present', NULL),
    if(quantity > 0, NULL, 'quantity_positive'),
    if(unit_price > 0, NULL, 'unit_price_positive'),
    if(channel IN ('ecommerce', 'loja_fisica'), NULL, 'channel_valid')
) AS broken_rules
FROM sale_candidates
WHERE broken_rules <> ''
