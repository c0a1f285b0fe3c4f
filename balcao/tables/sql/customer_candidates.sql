-- One cleaned row per customer id, before the fail rules.
SELECT customer_id, customer_name AS original_name,
       array_to_string([
           upper(word[1]) || lower(word[2:])
           FOR word IN string_split(regexp_replace(customer_name, '^(Sr|Sra|Srta|Dr|Dra)\.[[:space:]]+', ''), ' ')
       ], ' ') AS customer_name,
       upper(kept.state) AS state, state_name, region, country, registered_at
FROM (
    SELECT DISTINCT ON (customer_id) * FROM raw_customers
    ORDER BY customer_id, customer_name, state, country, registered_at
) AS kept
LEFT JOIN brazilian_states ON brazilian_states.state = upper(kept.state)
