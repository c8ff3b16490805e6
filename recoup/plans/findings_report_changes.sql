-- Vendor folders whose figures differ between the report over files generated before March 2026 and the one over all files.
WITH known AS (
    SELECT * FROM run_catalog WHERE generated_at < TIMESTAMP '2026-03-01'
), old_runs AS (
    WITH f AS (
        SELECT path, regexp_extract(path, '([^/]+)$', 1) AS fname, regexp_extract(path, '([^/]+)/[^/]+$', 1) AS parent FROM known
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
), new_runs AS (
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
), detail AS (
    WITH r AS (
        SELECT path, bool_or(diferencia_ajustada IS NOT NULL) AS adjusted FROM delivered_claims GROUP BY path
    ), c AS (
        SELECT d.*, r.adjusted, regexp_replace(observaciones_auditor, '^\s+|\s+$', '', 'g') AS note,
               regexp_replace(diferencia, '^\s+|\s+$', '', 'g') AS dt
        FROM delivered_claims d JOIN r USING (path)
    )
    SELECT path, folio, year(fec_recibo)::INTEGER AS year, quarter(fec_recibo)::INTEGER AS quarter,
           CASE WHEN adjusted THEN diferencia_ajustada
                ELSE coalesce(CASE WHEN regexp_full_match(dt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN dt::DOUBLE END, 0) END AS claimable,
           CASE WHEN coalesce(note, '') <> '' AND NOT starts_with(note, '#') THEN note
                WHEN ajuste_aplicado < -0.005 THEN 'Diferencia de costos (parcialmente compensada)'
                ELSE 'Diferencia de costos' END AS reason
    FROM c
), per_file AS (
    SELECT path, count(*) AS receipts, sum(claimable) AS claimable FROM detail GROUP BY path
), old_report AS (
    SELECT old_runs.vendor_folder, coalesce(sum(receipts), 0)::BIGINT AS receipts, round(coalesce(sum(claimable), 0), 2) AS claimable,
           round(coalesce(sum(compensated_amount), 0), 2) AS compensated,
           count(*) FILTER (path NOT IN (SELECT path FROM known)) AS new_files
    FROM old_runs JOIN run_catalog USING (path) LEFT JOIN per_file USING (path)
    GROUP BY old_runs.vendor_folder
), new_report AS (
    SELECT new_runs.vendor_folder, coalesce(sum(receipts), 0)::BIGINT AS receipts, round(coalesce(sum(claimable), 0), 2) AS claimable,
           round(coalesce(sum(compensated_amount), 0), 2) AS compensated,
           count(*) FILTER (path NOT IN (SELECT path FROM known)) AS new_files
    FROM new_runs JOIN run_catalog USING (path) LEFT JOIN per_file USING (path)
    GROUP BY new_runs.vendor_folder
)
SELECT n.vendor_folder, CASE WHEN o.receipts IS NULL THEN 'new' ELSE 'changed' END AS status,
       o.receipts AS receipts_before, n.receipts AS receipts_after, o.claimable AS claimable_before, n.claimable AS claimable_after,
       o.compensated AS compensated_before, n.compensated AS compensated_after, n.new_files
FROM new_report n LEFT JOIN old_report o USING (vendor_folder)
WHERE o.receipts IS NULL OR o.receipts <> n.receipts OR o.claimable <> n.claimable OR o.compensated <> n.compensated
