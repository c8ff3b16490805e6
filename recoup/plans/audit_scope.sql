-- Per vendor: years to audit and to match, label, gaps, date range, volume, lowest coverage, priority and delivered flag.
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
), plan AS (
    SELECT prov, anio, regexp_replace(regexp_replace(coalesce(accion, ''), '[0-9]', '', 'g'), '^\s+|\s+$', '', 'g') AS verb, reg_compras, pct
    FROM audit_plan WHERE prov IS NOT NULL
), v AS (
    SELECT prov, list_sort(list_distinct(list(anio))) AS audit_years,
           coalesce(list_sort(list_distinct(list(anio) FILTER (WHERE verb = 'Descargar/Ejecutar'))), []) AS match_years,
           sum(reg_compras) AS lines, min(pct) AS min_coverage
    FROM plan WHERE verb IN ('Descargar/Ejecutar', 'Ejecutar') GROUP BY prov
), prio AS (
    SELECT proveedor AS prov, min(prioridad) AS prioridad FROM vendor_priority GROUP BY proveedor
), delivered AS (
    SELECT DISTINCT regexp_extract(vendor_folder, '^([0-9]+)', 1)::BIGINT AS prov FROM k
    WHERE rk IS NOT NULL AND rk = (SELECT min(rk) FROM k k2 WHERE k2.vendor_folder = k.vendor_folder)
      AND regexp_extract(vendor_folder, '^([0-9]+)', 1) <> ''
), s AS (
    SELECT v.prov, v.audit_years::INTEGER[] AS audit_years, v.match_years::INTEGER[] AS match_years,
           CASE WHEN len(audit_years) = 1 THEN audit_years[1]::VARCHAR
                WHEN list_max(audit_years) - list_min(audit_years) + 1 = len(audit_years) THEN list_min(audit_years)::VARCHAR || '-' || list_max(audit_years)::VARCHAR
                ELSE array_to_string(audit_years, ', ') END AS label,
           list_max(audit_years) - list_min(audit_years) + 1 <> len(audit_years) AS has_gaps,
           len(match_years) > 0 AND len(match_years) < len(audit_years) AS partial_match,
           make_date(list_min(audit_years), 1, 1) AS start_date,
           CASE WHEN list_max(audit_years) IN (2025, 2026) THEN DATE '2026-03-31' ELSE make_date(list_max(audit_years), 12, 31) END AS end_date,
           v.lines::BIGINT AS lines, v.min_coverage, coalesce(prio.prioridad, 99999)::INTEGER AS priority
    FROM v LEFT JOIN prio USING (prov)
)
SELECT s.*, s.prov IN (SELECT prov FROM delivered) AS delivered FROM s
