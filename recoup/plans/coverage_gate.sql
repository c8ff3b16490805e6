-- Vendors due for matching: matched when the lake has candidate invoice lines for their tax ID, else passed when at least 90% of their lines carry a nonzero invoice cost, else rejected.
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
), due AS (
    SELECT DISTINCT prov::VARCHAR AS vendor_id FROM audit_plan
    WHERE prov IS NOT NULL AND regexp_replace(regexp_replace(coalesce(accion, ''), '[0-9]', '', 'g'), '^\s+|\s+$', '', 'g') = 'Descargar/Ejecutar'
), dl AS (
    SELECT * FROM (SELECT p.*, coalesce(regexp_replace(regexp_replace(vndnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS vendor_id FROM purchase_lines p) WHERE vendor_id IN (SELECT vendor_id FROM due)
), pv AS (
    SELECT vendor_id, count(*) AS lines, avg(CASE WHEN coalesce(ctonto_edi, 0) <> 0 THEN 1.0 ELSE 0.0 END) AS coverage,
           coalesce(arg_min(upper(regexp_replace(cnpj, '^\s+|\s+$', '', 'g')), line_seq)
                    FILTER (WHERE regexp_replace(coalesce(cnpj, ''), '^\s+|\s+$', '', 'g') <> ''), '') AS tax_id
    FROM dl GROUP BY vendor_id
), lk AS (
    SELECT DISTINCT tax_id, CASE WHEN regexp_matches(b, '[0-9][eE]') THEN '' ELSE regexp_replace(regexp_replace(b, '[^0-9]', '', 'g'), '^0+', '') END AS barcode_key,
           regexp_replace(upper(i), '[^A-Z0-9]', '', 'g') AS strong_key,
           regexp_replace(regexp_replace(i, '[^0-9]', '', 'g'), '^0+', '') AS weak_key
    FROM (SELECT coalesce(regexp_replace(regexp_replace(codbarra, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS b, coalesce(regexp_replace(regexp_replace(invnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS i, pv.tax_id FROM dl JOIN pv USING (vendor_id))
), cand AS (
    SELECT tax_id, count(*) AS candidate_lines FROM k
    WHERE tax_id <> '' AND barcode_key <> ''
      AND ((strong_key <> '' AND (tax_id, barcode_key, strong_key) IN (SELECT (tax_id, barcode_key, strong_key) FROM lk))
           OR (weak_key <> '' AND (tax_id, barcode_key, weak_key) IN (SELECT (tax_id, barcode_key, weak_key) FROM lk)))
    GROUP BY tax_id
)
SELECT pv.vendor_id, pv.tax_id, pv.lines, round_even(pv.coverage * 1e4, 0) / 1e4 AS coverage,
       coalesce(cand.candidate_lines, 0) AS candidate_lines,
       CASE WHEN coalesce(cand.candidate_lines, 0) > 0 THEN 'match' WHEN pv.coverage >= 0.9 THEN 'pass' ELSE 'reject' END AS status
FROM pv LEFT JOIN cand ON cand.tax_id = pv.tax_id
