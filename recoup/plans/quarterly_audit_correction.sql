-- Receipts whose due or paid amount moves by more than 0.005 when all quarters from 2025 on are replaced by those of the newer database.
WITH corrected AS (
    SELECT * FROM purchase_lines WHERE coalesce(rcvdt, podt) < DATE '2025-01-01'
    UNION ALL BY NAME
    SELECT * FROM purchase_lines_recent WHERE coalesce(rcvdt, podt) >= DATE '2025-01-01'
), b AS (
    WITH l AS (
        SELECT p.*,
               (regexp_replace(coalesce(uuid, ''), '^\s+|\s+$', '', 'g') <> '') OR ctonto_edi IS NOT NULL AS has_invoice,
               coalesce(regexp_replace(regexp_replace(vndnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS vendor_id,
               '11004'
               || right('0000' || coalesce(regexp_replace(regexp_replace(strnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), ''), 4)
               || right('00000000' || coalesce(regexp_replace(regexp_replace(rcvnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), ''), 8) AS receipt_key
        FROM purchase_lines p
    ), r AS (
        SELECT *,
               round_even(CASE WHEN has_invoice AND coalesce(ctonto_edi, 0) > 0 AND coalesce(ctonto_edi, 0) < coalesce(ctouni, 0)
                               THEN coalesce(ctonto_edi, 0) ELSE coalesce(ctouni, 0) END * 1e4, 0) / 1e4 AS cost,
               round_even(CASE WHEN has_invoice THEN coalesce(poriva_edi, 0) ELSE coalesce(iva_t007s, 0) END * 1e6, 0) / 1e6 AS vat,
               round_even(CASE WHEN has_invoice THEN coalesce(prieps_edi, 0) ELSE coalesce(ieps_t007s, 0) END * 1e6, 0) / 1e6 AS excise
        FROM l
    ), a AS (
        SELECT *, round_even(cost * coalesce(can_rec, 0) * (1 + vat) * (1 + excise) * 1e4, 0) / 1e4 AS amount,
               bool_or(tot_pagado_ne IS NOT NULL) OVER (PARTITION BY vendor_id) AS use_receipt_paid
        FROM r
    ), g AS (
        SELECT vendor_id, receipt_key, count(*) AS lines,
               round_even(sum(amount::DECIMAL(24, 4))::DOUBLE * 1e4, 0) / 1e4 AS due,
               round_even(max(CASE WHEN use_receipt_paid THEN coalesce(tot_pagado_ne, 0) ELSE coalesce(paynetamt, 0) END) * 1e4, 0) / 1e4 AS paid
        FROM a GROUP BY vendor_id, receipt_key
    )
    SELECT vendor_id, receipt_key, lines, due, paid, round_even((paid - due) * 1e4, 0) / 1e4 AS variance FROM g
), a AS (
    WITH l AS (
        SELECT p.*,
               (regexp_replace(coalesce(uuid, ''), '^\s+|\s+$', '', 'g') <> '') OR ctonto_edi IS NOT NULL AS has_invoice,
               coalesce(regexp_replace(regexp_replace(vndnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS vendor_id,
               '11004'
               || right('0000' || coalesce(regexp_replace(regexp_replace(strnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), ''), 4)
               || right('00000000' || coalesce(regexp_replace(regexp_replace(rcvnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), ''), 8) AS receipt_key
        FROM corrected p
    ), r AS (
        SELECT *,
               round_even(CASE WHEN has_invoice AND coalesce(ctonto_edi, 0) > 0 AND coalesce(ctonto_edi, 0) < coalesce(ctouni, 0)
                               THEN coalesce(ctonto_edi, 0) ELSE coalesce(ctouni, 0) END * 1e4, 0) / 1e4 AS cost,
               round_even(CASE WHEN has_invoice THEN coalesce(poriva_edi, 0) ELSE coalesce(iva_t007s, 0) END * 1e6, 0) / 1e6 AS vat,
               round_even(CASE WHEN has_invoice THEN coalesce(prieps_edi, 0) ELSE coalesce(ieps_t007s, 0) END * 1e6, 0) / 1e6 AS excise
        FROM l
    ), a AS (
        SELECT *, round_even(cost * coalesce(can_rec, 0) * (1 + vat) * (1 + excise) * 1e4, 0) / 1e4 AS amount,
               bool_or(tot_pagado_ne IS NOT NULL) OVER (PARTITION BY vendor_id) AS use_receipt_paid
        FROM r
    ), g AS (
        SELECT vendor_id, receipt_key, count(*) AS lines,
               round_even(sum(amount::DECIMAL(24, 4))::DOUBLE * 1e4, 0) / 1e4 AS due,
               round_even(max(CASE WHEN use_receipt_paid THEN coalesce(tot_pagado_ne, 0) ELSE coalesce(paynetamt, 0) END) * 1e4, 0) / 1e4 AS paid
        FROM a GROUP BY vendor_id, receipt_key
    )
    SELECT vendor_id, receipt_key, lines, due, paid, round_even((paid - due) * 1e4, 0) / 1e4 AS variance FROM g
)
SELECT vendor_id, receipt_key, b.due AS due_before, a.due AS due_after, b.paid AS paid_before, a.paid AS paid_after,
       b.variance AS variance_before, a.variance AS variance_after
FROM b FULL JOIN a USING (vendor_id, receipt_key)
WHERE b.due IS NULL OR a.due IS NULL OR abs(a.due - b.due) > 0.005 OR abs(a.paid - b.paid) > 0.005
