-- Receipt key, store+receipt and invoice group key of each line.
WITH c AS (
    SELECT line_seq,
           coalesce(regexp_replace(regexp_replace(vndnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS v,
           coalesce(regexp_replace(regexp_replace(strnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS s,
           coalesce(regexp_replace(regexp_replace(rcvnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS r,
           coalesce(regexp_replace(regexp_replace(invnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS i
    FROM purchase_lines
)
SELECT line_seq, '11004' || right('0000' || s, 4) || right('00000000' || r, 8) AS receipt_key, s || r AS store_receipt, v || '|' || s || '|' || i AS invoice_key
FROM c
