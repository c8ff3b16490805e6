-- Per vendor, store and invoice: audited amount due, amount paid (per-vendor source) and variance.
WITH l AS (
    SELECT p.*,
           (regexp_replace(coalesce(uuid, ''), '^\s+|\s+$', '', 'g') <> '') OR ctonto_edi IS NOT NULL AS has_invoice,
           coalesce(regexp_replace(regexp_replace(vndnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS vendor_id,
           coalesce(regexp_replace(regexp_replace(vndnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') || '|'
           || coalesce(regexp_replace(regexp_replace(strnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') || '|'
           || coalesce(regexp_replace(regexp_replace(invnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS invoice_key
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
           bool_or(tot_pagado_inv IS NOT NULL) OVER (PARTITION BY vendor_id) AS use_invoice_paid
    FROM r
), g AS (
    SELECT invoice_key, count(*) AS lines,
           round_even(sum(amount::DECIMAL(24, 4))::DOUBLE * 1e4, 0) / 1e4 AS due,
           round_even(max(CASE WHEN use_invoice_paid THEN coalesce(tot_pagado_inv, 0) ELSE coalesce(paynetamt, 0) END) * 1e4, 0) / 1e4 AS paid
    FROM a GROUP BY invoice_key
)
SELECT invoice_key, lines, due, paid, round_even((paid - due) * 1e4, 0) / 1e4 AS variance FROM g
