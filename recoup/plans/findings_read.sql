-- Delivered claim rows with a vendor and a numeric variance, with vendor folder and period read from the file path.
WITH p AS (
    SELECT *, regexp_extract(path, '([^/]+)$', 1) AS fname, regexp_extract(path, '([^/]+)/[^/]+$', 1) AS parent,
           regexp_replace(diferencia, '^\s+|\s+$', '', 'g') AS d
    FROM delivered_claims
), v AS (
    SELECT *, CASE WHEN parent = 'Reejecucion_validacion_pagos' THEN regexp_extract(fname, '^Validacion_(.+)\.xlsx$', 1)
                   ELSE regexp_extract(path, 'validaciones/([^/]+)/', 1) END AS vendor_folder
    FROM p
)
SELECT path, vendor_folder,
       CASE WHEN vendor_folder <> '' AND position(vendor_folder || '_' IN regexp_replace(fname, '\.xlsx$', '')) > 0
            THEN substr(regexp_replace(fname, '\.xlsx$', ''), position(vendor_folder || '_' IN regexp_replace(fname, '\.xlsx$', '')) + length(vendor_folder) + 1)
            ELSE 'complete' END AS period,
       proveedor, folio, d::DOUBLE AS variance
FROM v
WHERE regexp_full_match(d, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_replace(coalesce(proveedor, ''), '^\s+|\s+$', '', 'g') <> ''
