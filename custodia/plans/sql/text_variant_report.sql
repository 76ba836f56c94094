WITH v AS (
  SELECT 'region' AS columna, region AS valor FROM ventas_stage
  UNION ALL SELECT 'categoria', categoria FROM ventas_stage
  UNION ALL SELECT 'producto', producto FROM ventas_stage
  UNION ALL SELECT 'vendedor', vendedor FROM ventas_stage
), c AS (
  SELECT columna, valor, count(*) AS n FROM v WHERE valor IS NOT NULL GROUP BY columna, valor
), f AS (
  SELECT *, lower(regexp_replace(nfc_normalize(valor), '^\s+|\s+$', '', 'g')) AS forma FROM c
)
SELECT columna, forma, list_sort(list(valor)) AS variantes, CAST(sum(n) AS BIGINT) AS filas
FROM f GROUP BY columna, forma HAVING count(*) >= 2
