-- Invoice lines as loaded into the lake: tax ID, year and request as partitions, codes trimmed, every row kept.
SELECT upper(regexp_replace(rfc, '^\s+|\s+$', '', 'g')) AS tax_id,
       CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(year, '^\s+|\s+$', '', 'g')::INTEGER END AS year,
       request_id, zip_name, csv_name,
       regexp_replace(serie, '^\s+|\s+$', '', 'g') AS series, regexp_replace(folio, '^\s+|\s+$', '', 'g') AS number,
       regexp_replace(no_identificacion, '^\s+|\s+$', '', 'g') AS barcode, valor_unitario, uuid
FROM invoice_lines
