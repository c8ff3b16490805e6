-- Delivered runs that count per vendor folder: a re-run, else the complete run, else every partial run.
WITH f AS (
    SELECT path, regexp_extract(path, '([^/]+)$', 1) AS fname, regexp_extract(path, '([^/]+)/[^/]+$', 1) AS parent FROM run_catalog
), k AS (
    SELECT path,
           CASE WHEN parent = 'Reejecucion_validacion_pagos' AND regexp_full_match(fname, 'Validacion_.+\.xlsx') THEN regexp_extract(fname, '^Validacion_(.+)\.xlsx$', 1)
                ELSE parent END AS vendor_folder,
           CASE WHEN parent = 'Reejecucion_validacion_pagos' AND regexp_full_match(fname, 'Validacion_.+\.xlsx') THEN 'rerun'
                WHEN fname = 'Validacion_' || parent || '.xlsx' THEN 'complete'
                WHEN starts_with(fname, 'Validacion_' || parent || '_') AND ends_with(fname, '.xlsx') THEN 'partial' END AS kind
    FROM f WHERE NOT starts_with(fname, '~$')
), r AS (
    SELECT *, CASE kind WHEN 'rerun' THEN 1 WHEN 'complete' THEN 2 ELSE 3 END AS rk FROM k WHERE kind IS NOT NULL
)
SELECT vendor_folder, path, kind FROM r WHERE rk = (SELECT min(rk) FROM r r2 WHERE r2.vendor_folder = r.vendor_folder)
