WITH profiles AS (
    SELECT 'raw_sales' AS table_name,
           [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR = '', false)),
            count(nullif(regexp_matches(COLUMNS(*)::VARCHAR, '^ | $'), false))]
    FROM raw_sales
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name,
           [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR = '', false)),
            count(nullif(regexp_matches(COLUMNS(*)::VARCHAR, '^ | $'), false))]
    FROM raw_products
    UNION ALL BY NAME
    SELECT 'raw_customers' AS table_name,
           [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR = '', false)),
            count(nullif(regexp_matches(COLUMNS(*)::VARCHAR, '^ | $'), false))]
    FROM raw_customers
    UNION ALL BY NAME
    SELECT 'raw_competitor_prices' AS table_name,
           [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR = '', false)),
            count(nullif(regexp_matches(COLUMNS(*)::VARCHAR, '^ | $'), false))]
    FROM raw_competitor_prices
)
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
       counts[3] AS empty_count, counts[4] AS padded_count
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts)
