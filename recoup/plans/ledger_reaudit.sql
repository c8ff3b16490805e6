-- Each line re-audited, with its receipt and invoice totals written back on it.
WITH l AS (
    SELECT p.*,
           (regexp_replace(coalesce(uuid, ''), '^\s+|\s+$', '', 'g') <> '') OR ctonto_edi IS NOT NULL AS has_invoice,
           coalesce(regexp_replace(regexp_replace(vndnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS vendor_id,
           '11004' || right('0000' || coalesce(regexp_replace(regexp_replace(strnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), ''), 4) || right('00000000' || coalesce(regexp_replace(regexp_replace(rcvnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), ''), 8) AS receipt_key,
           coalesce(regexp_replace(regexp_replace(vndnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') || '|' || coalesce(regexp_replace(regexp_replace(strnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') || '|' || coalesce(regexp_replace(regexp_replace(invnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS invoice_key
    FROM purchase_lines p
), r AS (
    SELECT *,
           round_even(CASE WHEN has_invoice AND coalesce(ctonto_edi, 0) > 0 AND coalesce(ctonto_edi, 0) < coalesce(ctouni, 0)
                           THEN coalesce(ctonto_edi, 0) ELSE coalesce(ctouni, 0) END * 1e4, 0) / 1e4 AS audited_cost,
           round_even(CASE WHEN has_invoice THEN coalesce(poriva_edi, 0) ELSE coalesce(iva_t007s, 0) END * 1e6, 0) / 1e6 AS vat,
           round_even(CASE WHEN has_invoice THEN coalesce(prieps_edi, 0) ELSE coalesce(ieps_t007s, 0) END * 1e6, 0) / 1e6 AS excise
    FROM l
), a AS (
    SELECT *, round_even(audited_cost * coalesce(can_rec, 0) * (1 + vat) * (1 + excise) * 1e4, 0) / 1e4 AS audited_amount,
           bool_or(tot_pagado_ne IS NOT NULL) OVER (PARTITION BY vendor_id) AS use_receipt_paid,
           bool_or(tot_pagado_inv IS NOT NULL) OVER (PARTITION BY vendor_id) AS use_invoice_paid
    FROM r
), rt AS (
    SELECT vendor_id, receipt_key,
           round_even(sum(audited_amount::DECIMAL(24, 4))::DOUBLE * 1e4, 0) / 1e4 AS receipt_due,
           round_even(max(CASE WHEN use_receipt_paid THEN coalesce(tot_pagado_ne, 0) ELSE coalesce(paynetamt, 0) END) * 1e4, 0) / 1e4 AS receipt_paid
    FROM a GROUP BY vendor_id, receipt_key
), it AS (
    SELECT vendor_id, invoice_key,
           round_even(sum(audited_amount::DECIMAL(24, 4))::DOUBLE * 1e4, 0) / 1e4 AS invoice_due,
           round_even(max(CASE WHEN use_invoice_paid THEN coalesce(tot_pagado_inv, 0) ELSE coalesce(paynetamt, 0) END) * 1e4, 0) / 1e4 AS invoice_paid
    FROM a GROUP BY vendor_id, invoice_key
)
SELECT a.line_seq, a.vendor_id, a.receipt_key, a.invoice_key, a.audited_cost, a.audited_amount,
       rt.receipt_due, rt.receipt_paid, round_even((rt.receipt_paid - rt.receipt_due) * 1e4, 0) / 1e4 AS receipt_variance,
       it.invoice_due, it.invoice_paid, round_even((it.invoice_paid - it.invoice_due) * 1e4, 0) / 1e4 AS invoice_variance
FROM a JOIN rt USING (vendor_id, receipt_key) JOIN it USING (vendor_id, invoice_key)
