SELECT 'dw_staging' AS layer, 'stg_ventas' AS table_name, count(*) AS num_rows, 'fecha' AS partition_field,
       ['region'] AS clustering_fields FROM ventas_stage
UNION ALL
SELECT 'dw_core', 'fact_ventas', count(*), 'fecha', ['region'] FROM ventas_stage
