-- Each ledger line audited at the lower of system and invoiced cost.
WITH l AS (
    SELECT line_seq,
           (regexp_replace(coalesce(uuid, ''), '^\s+|\s+$', '', 'g') <> '') OR ctonto_edi IS NOT NULL AS has_invoice,
           coalesce(ctonto_edi, 0) AS inv_cost, coalesce(ctouni, 0) AS sys_cost, coalesce(can_rec, 0) AS qty,
           coalesce(poriva_edi, 0) AS inv_vat, coalesce(iva_t007s, 0) AS sys_vat,
           coalesce(prieps_edi, 0) AS inv_excise, coalesce(ieps_t007s, 0) AS sys_excise
    FROM purchase_lines
), r AS (
    SELECT line_seq, has_invoice, qty,
           round_even(CASE WHEN has_invoice AND inv_cost > 0 AND inv_cost < sys_cost THEN inv_cost ELSE sys_cost END * 1e4, 0) / 1e4 AS audited_cost,
           round_even(CASE WHEN has_invoice THEN inv_vat ELSE sys_vat END * 1e6, 0) / 1e6 AS audited_vat_rate,
           round_even(CASE WHEN has_invoice THEN inv_excise ELSE sys_excise END * 1e6, 0) / 1e6 AS audited_excise_rate
    FROM l
)
SELECT line_seq, has_invoice, audited_cost, audited_vat_rate, audited_excise_rate,
       round_even(audited_cost * qty * (1 + audited_vat_rate) * (1 + audited_excise_rate) * 1e4, 0) / 1e4 AS audited_amount
FROM r
