WITH p AS (
  SELECT vendedor, region, count(*) AS n FROM ventas_stage
  WHERE vendedor IS NOT NULL AND region IS NOT NULL GROUP BY vendedor, region
), r AS (
  SELECT *, row_number() OVER (PARTITION BY vendedor ORDER BY n DESC, region ASC) AS rk FROM p
)
SELECT vendedor, list_sort(list(region)) AS regiones,
       max(region) FILTER (WHERE rk = 1) AS region_principal,
       CAST(sum(n) FILTER (WHERE rk > 1) AS BIGINT) AS filas_fuera
FROM r GROUP BY vendedor HAVING count(*) > 1
