WITH j AS (
  SELECT CAST(timezone('UTC', _cargado_at) AS DATE) AS dia_carga, _archivo,
    CASE
      WHEN fecha IS NULL THEN 'null_fecha'
      WHEN region IS NULL OR categoria IS NULL OR producto IS NULL OR vendedor IS NULL THEN 'null_key'
      WHEN cantidad IS NULL OR cantidad = 0 THEN 'bad_cantidad'
      WHEN precio_unitario IS NULL OR precio_unitario <= 0 THEN 'bad_precio'
      WHEN descuento_pct IS NULL OR descuento_pct < 0 OR descuento_pct > 100 THEN 'bad_descuento'
    END AS reason
  FROM ventas_stage
)
SELECT dia_carga, reason, count(*) AS filas, count(DISTINCT _archivo) AS archivos
FROM j WHERE reason IS NOT NULL GROUP BY dia_carga, reason
