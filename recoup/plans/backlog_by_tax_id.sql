-- Pending download years merged per tax ID shared by several vendors.
WITH wanted AS (
    SELECT DISTINCT prov, anio FROM audit_plan
    WHERE prov IS NOT NULL AND regexp_replace(regexp_replace(coalesce(accion, ''), '[0-9]', '', 'g'), '^\s+|\s+$', '', 'g') = 'Descargar/Ejecutar'
), tax AS (
    SELECT prov, min(upper(regexp_replace(rfc, '^\s+|\s+$', '', 'g'))) AS tax_id FROM vendor_tax_ids
    WHERE prov IS NOT NULL AND regexp_replace(coalesce(rfc, ''), '^\s+|\s+$', '', 'g') <> '' GROUP BY prov
), present AS (
    SELECT DISTINCT upper(regexp_replace(rfc, '^\s+|\s+$', '', 'g')) AS tax_id, regexp_replace(year, '^\s+|\s+$', '', 'g')::INTEGER AS anio
    FROM invoice_lines WHERE regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]{4}')
), pairs AS (
    SELECT w.prov, w.anio, t.tax_id,
           CASE WHEN t.tax_id IS NULL THEN 'no_tax_id' WHEN p.tax_id IS NOT NULL THEN 'downloaded' ELSE 'pending' END AS pair_status
    FROM wanted w LEFT JOIN tax t USING (prov) LEFT JOIN present p ON p.tax_id = t.tax_id AND p.anio = w.anio
)
SELECT tax_id, list_sort(list_distinct(list(anio)))::INTEGER[] AS years, min(prov) AS first_vendor, list_sort(list_distinct(list(prov)))::BIGINT[] AS vendors
FROM pairs WHERE pair_status = 'pending' GROUP BY tax_id
