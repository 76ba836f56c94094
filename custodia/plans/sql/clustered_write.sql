SELECT fecha, region, count(*) AS filas FROM ventas_stage GROUP BY fecha, region
