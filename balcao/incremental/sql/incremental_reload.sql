SELECT table_name, coalesce(known ->> 'sale_id', known ->> 'product_id', known ->> 'customer_id') AS row_id,
       known ->> 'competitor' AS competitor,
       CASE WHEN was IS NULL THEN 'inserted' WHEN now IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
       nullif(array_to_string([name FOR name IN json_keys(was)
                               IF json_extract(was, name)::VARCHAR <> json_extract(now, name)::VARCHAR], ','), '')
           AS changed_columns
FROM (
    SELECT table_name, old.content AS was, new.content AS now, coalesce(was, now) AS known
    FROM published_rows AS old
    FULL JOIN later_published_rows AS new USING (table_name, key)
)
WHERE table_name LIKE 'silver%' AND was IS DISTINCT FROM now
