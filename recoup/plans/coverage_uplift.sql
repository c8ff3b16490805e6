-- Per vendor and receipt year over dated lines outside movement types 161 and 162: lines with a nonzero invoice cost before and after matching.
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
    SELECT tax_id, barcode_key, strong_key AS kk, any_value(cantidad) AS p_qty, any_value(valor_unitario) AS p_cost, any_value(tasa_iva) AS p_vat_rate, any_value(iva) AS p_vat, any_value(tasa_ieps) AS p_excise_rate, any_value(ieps) AS p_excise, any_value(total) AS p_total, any_value(uuid) AS p_uuid FROM (
        SELECT DISTINCT tax_id, barcode_key, strong_key, cantidad, valor_unitario, tasa_iva, iva, tasa_ieps, ieps, total, uuid
        FROM k WHERE coalesce(tax_id, '') <> '' AND barcode_key <> '' AND strong_key <> '') GROUP BY ALL HAVING count(*) = 1
), w_idx AS (
    SELECT tax_id, barcode_key, weak_key AS kk, any_value(cantidad) AS p_qty, any_value(valor_unitario) AS p_cost, any_value(tasa_iva) AS p_vat_rate, any_value(iva) AS p_vat, any_value(tasa_ieps) AS p_excise_rate, any_value(ieps) AS p_excise, any_value(total) AS p_total, any_value(uuid) AS p_uuid FROM (
        SELECT DISTINCT tax_id, barcode_key, weak_key, cantidad, valor_unitario, tasa_iva, iva, tasa_ieps, ieps, total, uuid
        FROM k WHERE coalesce(tax_id, '') <> '' AND barcode_key <> '' AND weak_key <> '') GROUP BY ALL HAVING count(*) = 1
), led AS (
    SELECT line_seq,
           coalesce(regexp_replace(regexp_replace(vndnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS vendor_id,
           upper(regexp_replace(cnpj, '^\s+|\s+$', '', 'g')) AS t,
           coalesce(regexp_replace(regexp_replace(codbarra, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS b,
           coalesce(regexp_replace(regexp_replace(invnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS i
    FROM purchase_lines WHERE rcvdt IS NOT NULL AND coalesce(cod_tipo_mvto NOT IN (161, 162), true)
), vt AS (
    SELECT vendor_id, arg_min(t, line_seq) FILTER (WHERE coalesce(t, '') <> '') AS tax_id FROM led GROUP BY vendor_id
), lk AS (
    SELECT led.line_seq, vt.tax_id,
           CASE WHEN regexp_matches(b, '[0-9][eE]') THEN '' ELSE regexp_replace(regexp_replace(b, '[^0-9]', '', 'g'), '^0+', '') END AS barcode_key,
           regexp_replace(upper(i), '[^A-Z0-9]', '', 'g') AS strong_key,
           regexp_replace(regexp_replace(i, '[^0-9]', '', 'g'), '^0+', '') AS weak_key
    FROM led JOIN vt USING (vendor_id)
), m AS (
    SELECT lk.line_seq, lk.tax_id, s.kk IS NOT NULL OR w.kk IS NOT NULL AS is_match,
           CASE WHEN s.kk IS NOT NULL THEN 'strong' WHEN w.kk IS NOT NULL THEN 'weak' END AS tier,
           CASE WHEN s.kk IS NOT NULL THEN s.p_qty WHEN w.kk IS NOT NULL THEN w.p_qty END AS p_qty,
           CASE WHEN s.kk IS NOT NULL THEN s.p_cost WHEN w.kk IS NOT NULL THEN w.p_cost END AS p_cost,
           CASE WHEN s.kk IS NOT NULL THEN s.p_vat_rate WHEN w.kk IS NOT NULL THEN w.p_vat_rate END AS p_vat_rate,
           CASE WHEN s.kk IS NOT NULL THEN s.p_vat WHEN w.kk IS NOT NULL THEN w.p_vat END AS p_vat,
           CASE WHEN s.kk IS NOT NULL THEN s.p_excise_rate WHEN w.kk IS NOT NULL THEN w.p_excise_rate END AS p_excise_rate,
           CASE WHEN s.kk IS NOT NULL THEN s.p_excise WHEN w.kk IS NOT NULL THEN w.p_excise END AS p_excise,
           CASE WHEN s.kk IS NOT NULL THEN s.p_total WHEN w.kk IS NOT NULL THEN w.p_total END AS p_total,
           CASE WHEN s.kk IS NOT NULL THEN s.p_uuid WHEN w.kk IS NOT NULL THEN w.p_uuid END AS p_uuid
    FROM lk
    LEFT JOIN s_idx s ON lk.tax_id = s.tax_id AND lk.barcode_key = s.barcode_key AND lk.strong_key = s.kk AND lk.barcode_key <> '' AND lk.strong_key <> ''
    LEFT JOIN w_idx w ON lk.tax_id = w.tax_id AND lk.barcode_key = w.barcode_key AND lk.weak_key = w.kk AND lk.barcode_key <> '' AND lk.weak_key <> ''
), f AS (
    SELECT p.line_seq, m.tier, m.tax_id, year(p.rcvdt) AS yr,
           coalesce(regexp_replace(regexp_replace(p.vndnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS vendor_id,
           p.ctobto_edi AS b_ctobto, p.impart_edi AS b_impart,
           p.canfac_edi AS b_canfac, p.factem_edi AS b_factem, p.ctonto_edi AS b_ctonto, p.poriva_edi AS b_poriva,
           p.impiva_edi AS b_impiva, p.prieps_edi AS b_prieps, p.imieps_edi AS b_imieps, p.totfactura AS b_total, p.uuid AS b_uuid,
           CASE WHEN m.is_match AND p.canfac_edi IS NULL THEN CASE WHEN regexp_full_match(regexp_replace(m.p_qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(m.p_qty, '^\s+|\s+$', '', 'g')::DOUBLE END ELSE p.canfac_edi END AS canfac_edi,
           CASE WHEN m.is_match AND p.factem_edi IS NULL THEN p.fact_empaq ELSE p.factem_edi END AS factem_edi,
           CASE WHEN m.is_match AND p.ctonto_edi IS NULL THEN CASE WHEN regexp_full_match(regexp_replace(m.p_cost, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(m.p_cost, '^\s+|\s+$', '', 'g')::DOUBLE END ELSE p.ctonto_edi END AS ctonto_edi,
           CASE WHEN m.is_match AND p.poriva_edi IS NULL THEN CASE WHEN regexp_full_match(regexp_replace(m.p_vat_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(m.p_vat_rate, '^\s+|\s+$', '', 'g')::DOUBLE END ELSE p.poriva_edi END AS poriva_edi,
           CASE WHEN m.is_match AND p.impiva_edi IS NULL THEN CASE WHEN regexp_full_match(regexp_replace(m.p_vat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(m.p_vat, '^\s+|\s+$', '', 'g')::DOUBLE END ELSE p.impiva_edi END AS impiva_edi,
           CASE WHEN m.is_match AND p.prieps_edi IS NULL THEN CASE WHEN regexp_full_match(regexp_replace(m.p_excise_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(m.p_excise_rate, '^\s+|\s+$', '', 'g')::DOUBLE END ELSE p.prieps_edi END AS prieps_edi,
           CASE WHEN m.is_match AND p.imieps_edi IS NULL THEN CASE WHEN regexp_full_match(regexp_replace(m.p_excise, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(m.p_excise, '^\s+|\s+$', '', 'g')::DOUBLE END ELSE p.imieps_edi END AS imieps_edi,
           CASE WHEN m.is_match AND p.totfactura IS NULL THEN CASE WHEN regexp_full_match(regexp_replace(m.p_total, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(m.p_total, '^\s+|\s+$', '', 'g')::DOUBLE END ELSE p.totfactura END AS totfactura,
           CASE WHEN m.is_match AND regexp_replace(coalesce(p.uuid, ''), '^\s+|\s+$', '', 'g') = '' AND regexp_replace(coalesce(m.p_uuid, ''), '^\s+|\s+$', '', 'g') <> ''
                THEN regexp_replace(m.p_uuid, '^\s+|\s+$', '', 'g') ELSE p.uuid END AS uuid
    FROM purchase_lines p JOIN m USING (line_seq)
), d AS (
    SELECT *,
           CASE WHEN ctonto_edi IS NOT NULL AND b_ctobto IS NULL THEN ctonto_edi * coalesce(factem_edi, 0) ELSE b_ctobto END AS ctobto_edi,
           CASE WHEN ctonto_edi IS NOT NULL AND b_impart IS NULL
                THEN ctonto_edi * coalesce(factem_edi, 0) * coalesce(canfac_edi, 0) * (1 + coalesce(poriva_edi, 0)) ELSE b_impart END AS impart_edi
    FROM f
), lake AS (
    SELECT DISTINCT upper(regexp_replace(rfc, '^\s+|\s+$', '', 'g')) AS tax_id, regexp_replace(year, '^\s+|\s+$', '', 'g')::INTEGER AS yr
    FROM invoice_lines WHERE regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]{4}')
), g AS (
    SELECT vendor_id, any_value(tax_id) AS tax_id, yr, count(*) AS lines,
           count(*) FILTER (WHERE coalesce(b_ctonto, 0) <> 0) AS before_n,
           count(*) FILTER (WHERE coalesce(ctonto_edi, 0) <> 0) AS after_n
    FROM d GROUP BY vendor_id, yr
)
SELECT g.vendor_id, g.yr::INTEGER AS year, g.lines, g.before_n AS lines_with_cost_before, g.after_n AS lines_with_cost_after,
       round_even(g.before_n / g.lines * 1e4, 0) / 1e4 AS share_before,
       round_even(g.after_n / g.lines * 1e4, 0) / 1e4 AS share_after,
       round_even((g.after_n / g.lines - g.before_n / g.lines) * 1e4, 0) / 1e4 AS gain,
       g.after_n - g.before_n AS lines_gained,
       lake.tax_id IS NOT NULL AS has_invoices
FROM g LEFT JOIN lake ON lake.tax_id = g.tax_id AND lake.yr = g.yr
