-- Exception report summary over one delivered file per vendor and period block: per vendor gross variance, distinct invoices, orders and receipts, plus a TOTAL row.
WITH p AS (
    SELECT path, regexp_extract(path, '([^/]+)$', 1) AS fname, regexp_extract(path, '([^/]+)/[^/]+$', 1) AS parent FROM run_catalog
), v AS (
    SELECT *, CASE WHEN parent = 'Reejecucion_validacion_pagos' THEN regexp_extract(fname, '^Validacion_(.+)\.xlsx$', 1)
                   ELSE regexp_extract(path, 'validaciones/([^/]+)/', 1) END AS vendor_folder
    FROM p WHERE NOT starts_with(fname, '~$')
), b AS (
    SELECT path, fname, vendor_folder,
           CASE WHEN vendor_folder <> '' AND position(vendor_folder || '_' IN regexp_replace(fname, '\.xlsx$', '')) > 0
                THEN substr(regexp_replace(fname, '\.xlsx$', ''), position(vendor_folder || '_' IN regexp_replace(fname, '\.xlsx$', '')) + length(vendor_folder) + 1)
                ELSE 'complete' END AS period
    FROM v
), chosen AS (
    SELECT arg_min(path, (lower(fname), path)) AS path FROM b GROUP BY vendor_folder, period
), rows AS (
    SELECT proveedor, folio, pedido, factura, regexp_replace(diferencia, '^\s+|\s+$', '', 'g')::DOUBLE AS variance
    FROM delivered_claims
    WHERE path IN (SELECT path FROM chosen)
      AND regexp_full_match(regexp_replace(diferencia, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND regexp_replace(coalesce(proveedor, ''), '^\s+|\s+$', '', 'g') <> ''
), per_vendor AS (
    SELECT proveedor, round_even(sum(variance), 2) AS variance, count(DISTINCT factura) AS invoices,
           count(DISTINCT coalesce(pedido, '')) AS orders, count(DISTINCT folio) AS receipts
    FROM rows GROUP BY proveedor
)
SELECT * FROM per_vendor
UNION ALL
SELECT 'TOTAL', round_even(sum(variance), 2), sum(invoices)::BIGINT, sum(orders)::BIGINT, sum(receipts)::BIGINT FROM per_vendor
