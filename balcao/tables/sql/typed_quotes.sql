-- Every raw quote with its time in UTC and its price in cents.
SELECT product_id, competitor, competitor_price AS raw_price,
       try_cast(competitor_price::VARCHAR AS DECIMAL(10, 2)) AS competitor_price,
       try_cast(part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00:00') AS TIMESTAMP)
           - to_minutes(if(part.sign = '-', -1, 1)
                        * (60 * coalesce(try_cast(part.hh AS INT), 0) + coalesce(try_cast(part.mm AS INT), 0)))
           AS collected_at
FROM (
    SELECT *, regexp_extract(
        collected_at,
        '^\s*(\d{4}-\d\d-\d\d)(?:[ T](\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d):?(\d\d)?)?)?\s*$',
        ['day', 'clock', 'sign', 'hh', 'mm']
    ) AS part
    FROM raw_competitor_prices
)
