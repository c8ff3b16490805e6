-- Per vendor: gross variance, distinct invoices, orders (blank counted as a value) and receipts, plus a TOTAL row.
WITH rows AS (
    SELECT proveedor, folio, pedido, factura, regexp_replace(diferencia, '^\s+|\s+$', '', 'g')::DOUBLE AS variance
    FROM delivered_claims
    WHERE regexp_full_match(regexp_replace(diferencia, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND regexp_replace(coalesce(proveedor, ''), '^\s+|\s+$', '', 'g') <> ''
), v AS (
    SELECT proveedor, round_even(sum(variance), 2) AS variance, count(DISTINCT factura) AS invoices,
           count(DISTINCT coalesce(pedido, '')) AS orders, count(DISTINCT folio) AS receipts
    FROM rows GROUP BY proveedor
)
SELECT * FROM v
UNION ALL
SELECT 'TOTAL', round_even(sum(variance), 2), sum(invoices)::BIGINT, sum(orders)::BIGINT, sum(receipts)::BIGINT FROM v
