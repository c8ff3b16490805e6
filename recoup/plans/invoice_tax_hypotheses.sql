-- Per class of invoice (single or mixed VAT rate): share whose total backed out at 16% explains the summed VAT.
WITH n AS (
    SELECT upper(regexp_replace(uuid, '^\s+|\s+$', '', 'g')) AS inv,
        CASE WHEN regexp_full_match(regexp_replace(tasa_iva, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(tasa_iva, '^\s+|\s+$', '', 'g')::DOUBLE END AS rate,
        CASE WHEN regexp_full_match(regexp_replace(iva, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(iva, '^\s+|\s+$', '', 'g')::DOUBLE END AS vat,
        CASE WHEN regexp_full_match(regexp_replace(total, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(total, '^\s+|\s+$', '', 'g')::DOUBLE END AS total_amount
    FROM invoice_lines
), i AS (
    SELECT inv, max(total_amount) AS total_amount, sum(vat) AS vat, count(DISTINCT rate) AS rates
    FROM n WHERE coalesce(inv, '') <> '' GROUP BY inv HAVING sum(vat) > 0
), c AS (
    SELECT CASE WHEN rates = 1 THEN 'single' WHEN rates > 1 THEN 'mixed' END AS class,
           total_amount / 1.16 * 0.16 - vat AS err FROM i
)
SELECT class, count(*) AS invoices,
       round_even(avg(CASE WHEN abs(err) <= 0.02 THEN 1.0 ELSE 0.0 END), 4) AS fit_share,
       round_even(avg(err), 4) AS mean_error
FROM c WHERE class IS NOT NULL GROUP BY class
