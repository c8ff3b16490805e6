-- A vendor's delivered block years collapsed to 'min-max', or one year.
WITH p AS (
    SELECT path, regexp_extract(path, '([^/]+)$', 1) AS fname, regexp_extract(path, '([^/]+)/[^/]+$', 1) AS parent FROM run_catalog
), v AS (
    SELECT *, CASE WHEN parent = 'Reejecucion_validacion_pagos' THEN regexp_extract(fname, '^Validacion_(.+)\.xlsx$', 1)
                   ELSE regexp_extract(path, 'validaciones/([^/]+)/', 1) END AS vendor_folder
    FROM p WHERE NOT starts_with(fname, '~$')
), a AS (
    SELECT vendor_folder,
           CASE WHEN vendor_folder <> '' AND position(vendor_folder IN fname) > 0 THEN substr(fname, position(vendor_folder IN fname) + length(vendor_folder)) ELSE fname END AS after
    FROM v
), y0 AS (
    SELECT vendor_folder, unnest(regexp_extract_all(after, '[0-9]+')) AS run FROM a
), y AS (
    SELECT vendor_folder, run::INTEGER AS y FROM y0 WHERE regexp_full_match(run, '20[0-9]{2}')
)
SELECT vendor_folder, CASE WHEN min(y) = max(y) THEN min(y)::VARCHAR ELSE min(y)::VARCHAR || '-' || max(y)::VARCHAR END AS span
FROM y GROUP BY vendor_folder
