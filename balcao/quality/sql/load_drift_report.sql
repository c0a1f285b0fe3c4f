SELECT old.table_name, old.metric, old.sale_date, old.value AS previous_value,
       coalesce(new.value, 0)::DECIMAL(24, 6) AS current_value,
       (current_value - previous_value)::DECIMAL(24, 6) AS difference,
       if(old.metric LIKE '%rows' OR old.metric LIKE '%revenue',
          10 * abs(difference) > previous_value, abs(difference) > 0.01) AS alert
FROM load_figures AS old
LEFT JOIN later_load_figures AS new
       ON old.table_name = new.table_name AND old.metric = new.metric
      AND old.sale_date IS NOT DISTINCT FROM new.sale_date
