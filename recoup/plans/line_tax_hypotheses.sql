-- Lines at VAT 16% and excise 8% within 0.02 of the declared amount, base times rate and tax backed out of the total.
WITH n AS (
    SELECT
        CASE WHEN regexp_full_match(regexp_replace(tasa_iva, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(tasa_iva, '^\s+|\s+$', '', 'g')::DOUBLE END AS vat_rate,
        CASE WHEN regexp_full_match(regexp_replace(iva, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(iva, '^\s+|\s+$', '', 'g')::DOUBLE END AS vat,
        CASE WHEN regexp_full_match(regexp_replace(tasa_ieps, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(tasa_ieps, '^\s+|\s+$', '', 'g')::DOUBLE END AS excise_rate,
        CASE WHEN regexp_full_match(regexp_replace(ieps, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(ieps, '^\s+|\s+$', '', 'g')::DOUBLE END AS excise,
        CASE WHEN regexp_full_match(regexp_replace(importe_impuesto, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(importe_impuesto, '^\s+|\s+$', '', 'g')::DOUBLE END AS declared,
        CASE WHEN regexp_full_match(regexp_replace(base, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(base, '^\s+|\s+$', '', 'g')::DOUBLE END AS base_amount,
        CASE WHEN regexp_full_match(regexp_replace(total, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(total, '^\s+|\s+$', '', 'g')::DOUBLE END AS total_amount
    FROM invoice_lines
)
SELECT 'vat' AS tax, count(*) FILTER (WHERE vat_rate = 0.16) AS lines,
       count(*) FILTER (WHERE vat_rate = 0.16 AND abs(declared - vat) <= 0.02) AS within_declared,
       count(*) FILTER (WHERE vat_rate = 0.16 AND abs(base_amount * 0.16 - vat) <= 0.02) AS within_base,
       count(*) FILTER (WHERE vat_rate = 0.16 AND abs(total_amount / 1.16 * 0.16 - vat) <= 0.02) AS within_total
FROM n
UNION ALL
SELECT 'excise', count(*) FILTER (WHERE excise_rate = 0.08), 0,
       count(*) FILTER (WHERE excise_rate = 0.08 AND abs(base_amount * 0.08 - excise) <= 0.02),
       count(*) FILTER (WHERE excise_rate = 0.08 AND abs(total_amount / 1.08 * 0.08 - excise) <= 0.02)
FROM n
