-- Receipts to claim: by the 'dif costos' label for label-driven vendors, else by variance strictly above 1.
WITH l AS (
    SELECT p.*,
           (regexp_replace(coalesce(uuid, ''), '^\s+|\s+$', '', 'g') <> '') OR ctonto_edi IS NOT NULL AS has_invoice,
           coalesce(regexp_replace(regexp_replace(vndnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS vendor_id,
           '11004'
           || right('0000' || coalesce(regexp_replace(regexp_replace(strnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), ''), 4)
           || right('00000000' || coalesce(regexp_replace(regexp_replace(rcvnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), ''), 8) AS receipt_key,
           regexp_replace(coalesce(rcvnbr, ''), '^\s+|\s+$', '', 'g') <> '' AS has_receipt,
           lower(regexp_replace(coalesce(concepto, ''), '^\s+|\s+$', '', 'g')) AS label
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
           bool_or(tot_pagado_ne IS NOT NULL) OVER (PARTITION BY vendor_id) AS use_receipt_paid,
           bool_or(label IN ('dif costos', 'sin diferencia', 'sobrepago', 'faltante')) OVER (PARTITION BY vendor_id) AS label_driven
    FROM r
), g AS (
    SELECT vendor_id, receipt_key, any_value(label_driven) AS label_driven,
           bool_or(has_receipt) AS has_receipt,
           bool_or(has_receipt AND label = 'dif costos') AS cost_label,
           round_even(sum(amount::DECIMAL(24, 4))::DOUBLE * 1e4, 0) / 1e4 AS due,
           round_even(max(CASE WHEN use_receipt_paid THEN coalesce(tot_pagado_ne, 0) ELSE coalesce(paynetamt, 0) END) * 1e4, 0) / 1e4 AS paid
    FROM a GROUP BY vendor_id, receipt_key
), v AS (
    SELECT *, round_even((paid - due) * 1e4, 0) / 1e4 AS variance FROM g
)
SELECT vendor_id, receipt_key, variance, CASE WHEN label_driven THEN 'label' ELSE 'threshold' END AS rule
FROM v
WHERE has_receipt AND ((label_driven AND cost_label) OR (NOT label_driven AND variance > 1))
