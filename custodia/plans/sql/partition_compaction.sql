SELECT fecha, count(*) AS filas FROM ventas_stage GROUP BY fecha
