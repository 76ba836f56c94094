WITH h AS (
  SELECT file_id, archivo, texto AS header,
         regexp_replace(regexp_replace(texto, '^\x{FEFF}', ''), '\r$', '') AS line
  FROM ventas_csv WHERE linea = 1
)
SELECT file_id, archivo, header,
       list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS columnas,
       list_sort(list_transform(string_split(line, ','), lambda x: lower(trim(x, ' ')))) =
         ['cantidad', 'categoria', 'descuento_pct', 'fecha', 'id_venta', 'precio_unitario', 'producto', 'region', 'vendedor']
         AS same_names
FROM h
WHERE line <> 'id_venta,fecha,region,categoria,producto,cantidad,precio_unitario,descuento_pct,vendedor'
