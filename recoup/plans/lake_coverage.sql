-- Years with invoice rows per tax ID.
SELECT DISTINCT upper(regexp_replace(rfc, '^\s+|\s+$', '', 'g')) AS tax_id,
       regexp_replace(year, '^\s+|\s+$', '', 'g')::INTEGER AS year
FROM invoice_lines
WHERE regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]{4}')
