-- Count and claimable amount of the claims of authoritative runs per vendor, receipt year, quarter and reason.
WITH f AS (
    SELECT path, regexp_extract(path, '([^/]+)$', 1) AS fname, regexp_extract(path, '([^/]+)/[^/]+$', 1) AS parent FROM run_catalog
), k AS (
    SELECT path,
           CASE WHEN parent = 'Reejecucion_validacion_pagos' AND regexp_full_match(fname, 'Validacion_.+\.xlsx') THEN regexp_extract(fname, '^Validacion_(.+)\.xlsx$', 1)
                ELSE parent END AS vendor_folder,
           CASE WHEN parent = 'Reejecucion_validacion_pagos' AND regexp_full_match(fname, 'Validacion_.+\.xlsx') THEN 1
                WHEN fname = 'Validacion_' || parent || '.xlsx' THEN 2
                WHEN starts_with(fname, 'Validacion_' || parent || '_') AND ends_with(fname, '.xlsx') THEN 3 END AS rk
    FROM f WHERE NOT starts_with(fname, '~$')
), runs AS (
    SELECT path FROM k WHERE rk IS NOT NULL AND rk = (SELECT min(rk) FROM k k2 WHERE k2.vendor_folder = k.vendor_folder)
), claims AS (
    SELECT d.* FROM delivered_claims d WHERE path IN (SELECT path FROM runs)
), r AS (
    SELECT path, bool_or(diferencia_ajustada IS NOT NULL) AS adjusted FROM claims GROUP BY path
), c AS (
    SELECT d.*, r.adjusted, regexp_replace(observaciones_auditor, '^\s+|\s+$', '', 'g') AS note,
           regexp_replace(diferencia, '^\s+|\s+$', '', 'g') AS dt
    FROM claims d JOIN r USING (path)
), detail AS (
    SELECT proveedor, year(fec_recibo)::INTEGER AS year, quarter(fec_recibo)::INTEGER AS quarter,
           CASE WHEN adjusted THEN diferencia_ajustada
                ELSE coalesce(CASE WHEN regexp_full_match(dt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN dt::DOUBLE END, 0) END AS claimable,
           CASE WHEN coalesce(note, '') <> '' AND NOT starts_with(note, '#') THEN note
                WHEN ajuste_aplicado < -0.005 THEN 'Diferencia de costos (parcialmente compensada)'
                ELSE 'Diferencia de costos' END AS reason
    FROM c
)
SELECT proveedor, year, quarter, reason, count(*) AS claims, round_even(sum(claimable), 2) AS claimable
FROM detail GROUP BY proveedor, year, quarter, reason
