SELECT avg(unit_price) + 3 * stddev_samp(unit_price) AS price_limit FROM accepted_sales
