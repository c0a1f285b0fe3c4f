SELECT table_name, if(table_name LIKE 'silver%' OR table_name = 'gold_customer_segments', 1, 2) AS built_in_run,
       row_count, revenue
FROM full_refresh
