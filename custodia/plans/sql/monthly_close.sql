WITH cierres AS (
  SELECT CAST(m AS DATE) AS cierre, CAST(m AS TIMESTAMP) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS instante
  FROM range(TIMESTAMP '2021-12-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(m)
), w AS (
  SELECT c.cierre, s.*, CAST(cantidad AS HUGEINT) * CAST(precio_unitario * 100 AS HUGEINT) * (100 - CAST(descuento_pct AS HUGEINT)) AS x,
    row_number() OVER (PARTITION BY c.cierre, id_venta ORDER BY _cargado_at DESC, fecha DESC NULLS LAST, region DESC NULLS LAST, categoria DESC NULLS LAST, producto DESC NULLS LAST,
             cantidad DESC NULLS LAST, precio_unitario DESC NULLS LAST, descuento_pct DESC NULLS LAST, vendedor DESC NULLS LAST) AS newest
  FROM ventas_stage s JOIN cierres c ON timezone('UTC', s._cargado_at) < c.instante
), cifras AS (
  SELECT cierre, CAST(date_trunc('month', fecha) AS DATE) AS mes, region, count(*) AS ventas, coalesce(sum(CAST(CAST(CASE WHEN x < 0 THEN -((-x + 50) // 100) ELSE (x + 50) // 100 END AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))), 0) AS importe
  FROM w WHERE newest = 1 AND fecha IS NOT NULL AND date_trunc('month', fecha) <= cierre GROUP BY ALL
), asientos AS (
  SELECT cierre, mes, region, ventas, importe FROM cifras
  UNION ALL SELECT CAST(cierre + INTERVAL 1 MONTH AS DATE), mes, region, -ventas, -importe FROM cifras
  WHERE cierre < DATE '2025-12-01'
)
SELECT cierre, mes, region, CAST(sum(ventas) AS BIGINT) AS ventas, CAST(sum(importe) AS DECIMAL(38,2)) AS importe
FROM asientos GROUP BY ALL HAVING sum(ventas) <> 0 OR sum(importe) <> 0
