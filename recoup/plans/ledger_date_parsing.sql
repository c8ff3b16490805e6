-- Text dates parsed as spreadsheet serials, ISO or day/month/year; payment dates in or before 1900 become null.
WITH t AS (
    SELECT line_seq,
           regexp_replace(invdt, '^\s+|\s+$', '', 'g') AS a,
           regexp_replace(paychkdt, '^\s+|\s+$', '', 'g') AS b,
           regexp_replace(paychkdt_ne, '^\s+|\s+$', '', 'g') AS c
    FROM purchase_lines
), p AS (
    SELECT line_seq, a, b, c,
        CASE WHEN regexp_full_match(a, '[0-9]{1,9}') THEN CASE WHEN a::INTEGER > 20000 THEN DATE '1899-12-30' + a::INTEGER END
             WHEN regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(a, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(a, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(a, '%d/%m/%Y')::DATE END AS da,
        CASE WHEN regexp_full_match(b, '[0-9]{1,9}') THEN CASE WHEN b::INTEGER > 20000 THEN DATE '1899-12-30' + b::INTEGER END
             WHEN regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(b, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(b, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(b, '%d/%m/%Y')::DATE END AS db,
        CASE WHEN regexp_full_match(c, '[0-9]{1,9}') THEN CASE WHEN c::INTEGER > 20000 THEN DATE '1899-12-30' + c::INTEGER END
             WHEN regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(c, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(c, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(c, '%d/%m/%Y')::DATE END AS dc
    FROM t
)
SELECT line_seq, da AS invoice_date,
       CASE WHEN year(db) > 1900 THEN db END AS pay_date,
       CASE WHEN year(dc) > 1900 THEN dc END AS paid_invoice_pay_date,
       list_filter([CASE WHEN coalesce(a, '') <> '' AND da IS NULL THEN 'invdt' END,
                    CASE WHEN coalesce(b, '') <> '' AND db IS NULL THEN 'paychkdt' END,
                    CASE WHEN coalesce(c, '') <> '' AND dc IS NULL THEN 'paychkdt_ne' END], lambda x: x IS NOT NULL) AS unparsed
FROM p
