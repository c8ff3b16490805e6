-- Plan rows with a vendor, each action reduced to its verb.
SELECT prov, anio, regexp_replace(regexp_replace(coalesce(accion, ''), '[0-9]', '', 'g'), '^\s+|\s+$', '', 'g') AS verb, reg_compras, reg_edi, pct
FROM audit_plan WHERE prov IS NOT NULL
