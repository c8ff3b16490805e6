-- Each ledger line matched to one unambiguous invoice line of the chosen requests: strong key first, then weak.
WITH l AS (
    SELECT *, upper(regexp_replace(rfc, '^\s+|\s+$', '', 'g')) AS tax_id,
           CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(year, '^\s+|\s+$', '', 'g')::INTEGER END AS y,
           coalesce(regexp_replace(regexp_replace(no_identificacion, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS b
    FROM invoice_lines
), req AS (
    SELECT tax_id, request_id, count(DISTINCT y) AS n_years, count(*) AS n_rows FROM l GROUP BY ALL
), chosen AS (
    SELECT tax_id, y, request_id FROM (
        SELECT p.tax_id, p.y, p.request_id,
               row_number() OVER (PARTITION BY p.tax_id, p.y ORDER BY r.n_years DESC, r.n_rows DESC,
                                  CASE WHEN regexp_full_match(p.request_id, '[0-9]+') THEN p.request_id::DECIMAL(38, 0) END ASC NULLS LAST,
                                  p.request_id ASC) AS rk
        FROM (SELECT DISTINCT tax_id, request_id, y FROM l WHERE y IS NOT NULL) p JOIN req r USING (tax_id, request_id)
    ) WHERE rk = 1
), k AS (
    SELECT l.*,
           CASE WHEN regexp_matches(b, '[0-9][eE]') THEN '' ELSE regexp_replace(regexp_replace(b, '[^0-9]', '', 'g'), '^0+', '') END AS barcode_key,
           regexp_replace(upper(coalesce(serie, '') || coalesce(folio, '')), '[^A-Z0-9]', '', 'g') AS strong_key,
           regexp_replace(regexp_replace(coalesce(folio, ''), '[^0-9]', '', 'g'), '^0+', '') AS weak_key
    FROM l JOIN chosen USING (tax_id, y, request_id)
), s_idx AS (
    SELECT tax_id, barcode_key, strong_key AS kk, any_value(valor_unitario) AS vu, any_value(uuid) AS uu FROM (
        SELECT DISTINCT tax_id, barcode_key, strong_key, cantidad, valor_unitario, tasa_iva, iva, tasa_ieps, ieps, total, uuid
        FROM k WHERE coalesce(tax_id, '') <> '' AND barcode_key <> '' AND strong_key <> '') GROUP BY ALL HAVING count(*) = 1
), w_idx AS (
    SELECT tax_id, barcode_key, weak_key AS kk, any_value(valor_unitario) AS vu, any_value(uuid) AS uu FROM (
        SELECT DISTINCT tax_id, barcode_key, weak_key, cantidad, valor_unitario, tasa_iva, iva, tasa_ieps, ieps, total, uuid
        FROM k WHERE coalesce(tax_id, '') <> '' AND barcode_key <> '' AND weak_key <> '') GROUP BY ALL HAVING count(*) = 1
), led AS (
    SELECT line_seq,
           coalesce(regexp_replace(regexp_replace(vndnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS vendor_id,
           upper(regexp_replace(cnpj, '^\s+|\s+$', '', 'g')) AS t,
           coalesce(regexp_replace(regexp_replace(codbarra, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS b,
           coalesce(regexp_replace(regexp_replace(invnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS i
    FROM purchase_lines
), vt AS (
    SELECT vendor_id, arg_min(t, line_seq) FILTER (WHERE coalesce(t, '') <> '') AS tax_id FROM led GROUP BY vendor_id
), lk AS (
    SELECT led.line_seq, vt.tax_id,
           CASE WHEN regexp_matches(b, '[0-9][eE]') THEN '' ELSE regexp_replace(regexp_replace(b, '[^0-9]', '', 'g'), '^0+', '') END AS barcode_key,
           regexp_replace(upper(i), '[^A-Z0-9]', '', 'g') AS strong_key,
           regexp_replace(regexp_replace(i, '[^0-9]', '', 'g'), '^0+', '') AS weak_key
    FROM led JOIN vt USING (vendor_id)
)
SELECT lk.line_seq,
       CASE WHEN s.kk IS NOT NULL THEN 'strong' WHEN w.kk IS NOT NULL THEN 'weak' END AS match_tier,
       CASE WHEN s.kk IS NOT NULL THEN s.vu ELSE w.vu END AS inv_unit_cost,
       CASE WHEN s.kk IS NOT NULL THEN s.uu ELSE w.uu END AS inv_uuid
FROM lk
LEFT JOIN s_idx s ON lk.tax_id = s.tax_id AND lk.barcode_key = s.barcode_key AND lk.strong_key = s.kk AND lk.barcode_key <> '' AND lk.strong_key <> ''
LEFT JOIN w_idx w ON lk.tax_id = w.tax_id AND lk.barcode_key = w.barcode_key AND lk.weak_key = w.kk AND lk.barcode_key <> '' AND lk.weak_key <> ''
