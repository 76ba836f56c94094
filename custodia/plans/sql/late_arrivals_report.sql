WITH l AS (
  SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes,
         CAST(CAST(timezone('UTC', _cargado_at) AS DATE) - fecha AS INTEGER) AS lag
  FROM ventas_stage WHERE fecha IS NOT NULL
)
SELECT mes, count(*) AS filas, count(*) FILTER (WHERE lag > 2) AS tardias,
       count(*) FILTER (WHERE lag > 90) AS tardias_90, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY mes
