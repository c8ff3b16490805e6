-- Vendor summaries to append to the findings history: vendors that are new, or whose receipts, claimable or compensated amount moved by 0.01 or more since their latest entry.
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
    SELECT path, vendor_folder FROM k WHERE rk IS NOT NULL AND rk = (SELECT min(rk) FROM k k2 WHERE k2.vendor_folder = k.vendor_folder)
), rc AS (
    SELECT r.vendor_folder, max(c.vendor_name) AS vendor_name, sum(coalesce(c.compensated_amount, 0)) AS compensated,
           min(c.first_refund_date) AS first_refund, max(c.last_refund_date) AS last_refund, max(r.path) AS run_path
    FROM runs r JOIN run_catalog c USING (path) GROUP BY r.vendor_folder
), claims AS (
    SELECT * FROM delivered_claims WHERE path IN (SELECT path FROM runs)
), adj AS (
    SELECT path, bool_or(diferencia_ajustada IS NOT NULL) AS adjusted FROM claims GROUP BY path
), detail AS (
    SELECT c.proveedor, c.folio, c.fec_recibo, c.total_pagado, c.debio_pagar, year(c.fec_recibo) AS year,
           CASE WHEN parent = 'Reejecucion_validacion_pagos' THEN regexp_extract(fname, '^Validacion_(.+)\.xlsx$', 1)
                ELSE regexp_extract(c.path, 'validaciones/([^/]+)/', 1) END AS vendor_folder,
           CASE WHEN adj.adjusted THEN c.diferencia_ajustada
                ELSE coalesce(CASE WHEN regexp_full_match(regexp_replace(c.diferencia, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                   THEN regexp_replace(c.diferencia, '^\s+|\s+$', '', 'g')::DOUBLE END, 0) END AS claimable,
           CASE WHEN coalesce(regexp_replace(c.observaciones_auditor, '^\s+|\s+$', '', 'g'), '') <> ''
                     AND NOT starts_with(regexp_replace(c.observaciones_auditor, '^\s+|\s+$', '', 'g'), '#')
                THEN regexp_replace(c.observaciones_auditor, '^\s+|\s+$', '', 'g')
                WHEN c.ajuste_aplicado < -0.005 THEN 'Diferencia de costos (parcialmente compensada)'
                ELSE 'Diferencia de costos' END AS reason
    FROM (SELECT *, regexp_extract(path, '([^/]+)$', 1) AS fname, regexp_extract(path, '([^/]+)/[^/]+$', 1) AS parent FROM claims) c
    JOIN adj USING (path)
), pv AS (
    SELECT vendor_folder, min(fec_recibo) AS first_receipt, max(fec_recibo) AS last_receipt,
           list_sort(list_distinct(list(year) FILTER (WHERE year IS NOT NULL))) AS years, count(DISTINCT folio) AS receipts,
           sum(total_pagado) AS paid, sum(debio_pagar) AS due, sum(claimable) AS claimable, max(proveedor) AS vendor_id
    FROM detail GROUP BY vendor_folder
), top AS (
    SELECT vendor_folder, first(reason ORDER BY amount DESC NULLS LAST, reason DESC) AS reason
    FROM (SELECT vendor_folder, reason, sum(claimable) AS amount FROM detail GROUP BY ALL) GROUP BY vendor_folder
), summary AS (
    SELECT rc.vendor_folder, coalesce(nullif(regexp_extract(rc.vendor_folder, '^[0-9]+'), ''), pv.vendor_id) AS vendor_id, rc.vendor_name,
           coalesce(pv.first_receipt, rc.first_refund) AS span_start, coalesce(pv.last_receipt, rc.last_refund) AS span_end,
           coalesce(pv.years, [])::INTEGER[] AS years, coalesce(pv.receipts, 0) AS receipts,
           round_even(coalesce(pv.paid, 0), 2) AS paid, round_even(coalesce(pv.due, 0), 2) AS due,
           round_even(coalesce(pv.claimable, 0), 2) AS claimable, round_even(rc.compensated, 2) AS compensated,
           round_even(coalesce(pv.claimable, 0) + rc.compensated, 2) AS detected,
           CASE WHEN top.reason IS NOT NULL THEN top.reason WHEN rc.compensated > 0 THEN 'Compensado totalmente' ELSE 'Sin diferencias' END AS main_reason, rc.run_path
    FROM rc LEFT JOIN pv USING (vendor_folder) LEFT JOIN top USING (vendor_folder)
), latest AS (
    SELECT proveedor,
           first({'recibos': recibos, 'reclamable': monto_reclamable, 'compensado': monto_compensado}
                 ORDER BY fecha DESC NULLS LAST, monto_reclamable DESC NULLS LAST, recibos DESC NULLS LAST, monto_compensado DESC NULLS LAST) AS last
    FROM findings_history GROUP BY proveedor
)
SELECT (SELECT max(generated_at) FROM run_catalog) AS fecha, s.vendor_id AS proveedor, s.vendor_name AS nombre,
       s.receipts::BIGINT AS recibos, s.claimable AS monto_reclamable, s.compensated AS monto_compensado,
       s.detected AS monto_detectado, s.run_path AS archivo
FROM summary s LEFT JOIN latest l ON l.proveedor = s.vendor_id
WHERE s.vendor_id IS NOT NULL
  AND (l.last.recibos IS NULL
       OR abs(s.receipts - l.last.recibos) >= 0.01
       OR abs(s.claimable - l.last.reclamable) >= 0.01 - 1e-9
       OR abs(s.compensated - l.last.compensado) >= 0.01 - 1e-9)
