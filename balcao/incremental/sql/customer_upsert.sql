WITH usable AS (
    SELECT record_id, received_at, customer_id, customer_name AS original_name,
           array_to_string([
               upper(word[1]) || lower(word[2:])
               FOR word IN string_split(regexp_replace(customer_name, '^(Sr|Sra|Srta|Dr|Dra)\.[[:space:]]+', ''), ' ')
           ], ' ') AS customer_name,
           place.*, country, registered_at
    FROM customer_feed
    JOIN brazilian_states AS place ON place.state = upper(customer_feed.state)
    WHERE customer_id IS NOT NULL
)
SELECT new.* EXCLUDE (received_at),
       CASE WHEN old.customer_id IS NULL THEN 'inserted'
            WHEN (new.original_name, new.state, new.country, new.registered_at) IS DISTINCT FROM
                 (old.original_name, old.state, old.country, old.registered_at) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (
    SELECT DISTINCT ON (customer_id) *
    FROM (SELECT * FROM silver_customers UNION ALL BY NAME SELECT * FROM usable)
    ORDER BY customer_id, received_at DESC NULLS LAST, record_id DESC
) AS new
LEFT JOIN silver_customers AS old USING (customer_id)
