-- Per tax ID and tier: invoice keys that map to several distinct invoice lines of the chosen requests, and those lines.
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
), t AS (
    SELECT DISTINCT 'strong' AS tier, tax_id, barcode_key, strong_key AS tier_key, cantidad, valor_unitario, tasa_iva, iva, tasa_ieps, ieps, total, uuid
    FROM k WHERE coalesce(tax_id, '') <> '' AND barcode_key <> '' AND strong_key <> ''
    UNION ALL
    SELECT DISTINCT 'weak', tax_id, barcode_key, weak_key, cantidad, valor_unitario, tasa_iva, iva, tasa_ieps, ieps, total, uuid
    FROM k WHERE coalesce(tax_id, '') <> '' AND barcode_key <> '' AND weak_key <> ''
), g AS (
    SELECT tier, tax_id, barcode_key, tier_key, count(*) AS n FROM t GROUP BY ALL HAVING count(*) > 1
)
SELECT tax_id, tier, count(*) AS ambiguous_keys, sum(n)::BIGINT AS conflict_rows FROM g GROUP BY tax_id, tier
