-- Barcode, strong and weak match keys of every downloaded invoice line.
WITH c AS (
    SELECT *, coalesce(regexp_replace(regexp_replace(no_identificacion, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS b
    FROM invoice_lines
)
SELECT upper(regexp_replace(rfc, '^\s+|\s+$', '', 'g')) AS tax_id, request_id,
       CASE WHEN regexp_matches(b, '[0-9][eE]') THEN '' ELSE regexp_replace(regexp_replace(b, '[^0-9]', '', 'g'), '^0+', '') END AS barcode_key,
       regexp_replace(upper(coalesce(serie, '') || coalesce(folio, '')), '[^A-Z0-9]', '', 'g') AS strong_key,
       regexp_replace(regexp_replace(coalesce(folio, ''), '[^0-9]', '', 'g'), '^0+', '') AS weak_key,
       valor_unitario
FROM c
