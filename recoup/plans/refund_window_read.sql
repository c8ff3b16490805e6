-- Payment movements with a real payment date between 2020-01-01 and 2026-12-31.
SELECT movement_seq, vndnbr, invnbr, strnbr, rcpnbr, grsinvamt, chknbr, chkdt, cod_type_code, doc_text, bsak_bsik_xref3
FROM payment_movements
WHERE chkdt IS NOT NULL AND year(chkdt) > 1900 AND chkdt BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
