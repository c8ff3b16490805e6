-- Supplier refunds among payment movements: receipt refunds (KG with a cross reference starting 14) or invoice refunds (MR8M), cleared or not.
WITH t AS (
    SELECT movement_seq, grsinvamt, chkdt,
           regexp_replace(coalesce(vndnbr, ''), '^\s+|\s+$', '', 'g') AS vndnbr,
           regexp_replace(coalesce(invnbr, ''), '^\s+|\s+$', '', 'g') AS invnbr,
           regexp_replace(coalesce(strnbr, ''), '^\s+|\s+$', '', 'g') AS strnbr,
           regexp_replace(coalesce(rcpnbr, ''), '^\s+|\s+$', '', 'g') AS rcpnbr,
           upper(regexp_replace(coalesce(cod_type_code, ''), '^\s+|\s+$', '', 'g')) AS code,
           upper(regexp_replace(coalesce(doc_text, ''), '^\s+|\s+$', '', 'g')) AS doc,
           regexp_replace(coalesce(bsak_bsik_xref3, ''), '^\s+|\s+$', '', 'g') AS xref,
           lower(regexp_replace(coalesce(chknbr, ''), '^\s+|\s+$', '', 'g')) AS chk
    FROM payment_movements WHERE grsinvamt < 0
), k AS (
    SELECT *, CASE WHEN code = 'KG' AND starts_with(xref, '14') THEN 'KG' WHEN doc = 'MR8M' THEN 'MR8M' END AS kind FROM t
)
SELECT movement_seq, kind, chk NOT IN ('', '0', '0.0', 'none', 'nan') AS cleared, vndnbr, invnbr, strnbr, rcpnbr, grsinvamt, chkdt
FROM k WHERE kind IS NOT NULL
