-- Invoice rows whose barcode key is among the ledger's and whose strong or weak key is among the ledger's.
WITH led AS (
    SELECT coalesce(regexp_replace(regexp_replace(codbarra, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS b,
           coalesce(regexp_replace(regexp_replace(invnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS i
    FROM purchase_lines
), lk AS (
    SELECT CASE WHEN regexp_matches(b, '[0-9][eE]') THEN '' ELSE regexp_replace(regexp_replace(b, '[^0-9]', '', 'g'), '^0+', '') END AS barcode_key,
           regexp_replace(upper(i), '[^A-Z0-9]', '', 'g') AS strong_key,
           regexp_replace(regexp_replace(i, '[^0-9]', '', 'g'), '^0+', '') AS weak_key
    FROM led
), inv AS (
    SELECT *, coalesce(regexp_replace(regexp_replace(no_identificacion, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS b FROM invoice_lines
), ik AS (
    SELECT *,
           CASE WHEN regexp_matches(b, '[0-9][eE]') THEN '' ELSE regexp_replace(regexp_replace(b, '[^0-9]', '', 'g'), '^0+', '') END AS barcode_key,
           regexp_replace(upper(coalesce(serie, '') || coalesce(folio, '')), '[^A-Z0-9]', '', 'g') AS strong_key,
           regexp_replace(regexp_replace(coalesce(folio, ''), '[^0-9]', '', 'g'), '^0+', '') AS weak_key
    FROM inv
)
SELECT rfc, request_id, serie, folio, no_identificacion, valor_unitario, uuid
FROM ik
WHERE barcode_key <> '' AND barcode_key IN (SELECT barcode_key FROM lk)
  AND ((strong_key <> '' AND strong_key IN (SELECT strong_key FROM lk)) OR (weak_key <> '' AND weak_key IN (SELECT weak_key FROM lk)))
