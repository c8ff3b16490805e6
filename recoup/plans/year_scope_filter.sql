-- Ledger lines whose receipt year is among the plan's years for their vendor; vendors without plan years keep every line.
WITH py AS (
    SELECT DISTINCT prov::VARCHAR AS vendor_id, anio FROM audit_plan
    WHERE prov IS NOT NULL AND regexp_replace(regexp_replace(coalesce(accion, ''), '[0-9]', '', 'g'), '^\s+|\s+$', '', 'g') IN ('Descargar/Ejecutar', 'Ejecutar')
), l AS (
    SELECT line_seq, rcvdt, coalesce(regexp_replace(regexp_replace(vndnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS vendor_id FROM purchase_lines
)
SELECT line_seq FROM l
WHERE vendor_id NOT IN (SELECT vendor_id FROM py)
   OR EXISTS (SELECT 1 FROM py WHERE py.vendor_id = l.vendor_id AND py.anio = year(l.rcvdt))
