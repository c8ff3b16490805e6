-- One delivered file per vendor folder and period block: the smallest lower-cased file name.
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
)
SELECT vendor_folder, period, arg_min(path, (lower(fname), path)) AS path FROM b GROUP BY vendor_folder, period
