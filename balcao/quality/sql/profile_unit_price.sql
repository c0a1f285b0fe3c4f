WITH usable AS (
    SELECT unit_price AS price FROM raw_sales WHERE NOT isnan(unit_price) AND abs(unit_price) < 100000000
), summary AS (
    SELECT count(*) AS price_count, (SELECT count(*) FROM raw_sales) - count(*) AS unusable_count,
           avg(price) AS mean_price, stddev_samp(price) AS stddev_price, min(price) AS min_price,
           max(price) AS max_price, mean_price + 3 * stddev_price AS outlier_limit
    FROM usable
)
SELECT *, (SELECT count(*) FROM usable WHERE price > outlier_limit) AS outlier_count FROM summary
