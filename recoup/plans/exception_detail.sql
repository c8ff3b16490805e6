-- Per vendor, receipt and store: sorted distinct orders and invoices as text, gross variance and rows.
WITH rows AS (
    SELECT proveedor, nota_entrada, tienda_cedis, pedido, factura, regexp_replace(diferencia, '^\s+|\s+$', '', 'g')::DOUBLE AS variance
    FROM delivered_claims
    WHERE regexp_full_match(regexp_replace(diferencia, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND regexp_replace(coalesce(proveedor, ''), '^\s+|\s+$', '', 'g') <> ''
)
SELECT proveedor, nota_entrada, tienda_cedis,
       coalesce(array_to_string(list_sort(list_distinct(list(pedido) FILTER (WHERE regexp_replace(coalesce(pedido, ''), '^\s+|\s+$', '', 'g') <> ''))), ', '), '') AS orders,
       coalesce(array_to_string(list_sort(list_distinct(list(factura) FILTER (WHERE regexp_replace(coalesce(factura, ''), '^\s+|\s+$', '', 'g') <> ''))), ', '), '') AS invoices,
       round_even(sum(variance), 2) AS variance, count(*) AS rows
FROM rows GROUP BY proveedor, nota_entrada, tienda_cedis
