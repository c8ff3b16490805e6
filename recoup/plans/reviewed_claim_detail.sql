-- Ledger lines of reviewed receipts, matched on receipt key and receipt date; lines of the key on other dates counted as collisions.
WITH rev AS (
    SELECT DISTINCT folio, fec_recibo FROM delivered_claims
), l AS (
    SELECT line_seq, rcvdt,
           '11004'
           || right('0000' || coalesce(regexp_replace(regexp_replace(strnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), ''), 4)
           || right('00000000' || coalesce(regexp_replace(regexp_replace(rcvnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), ''), 8) AS receipt_key
    FROM purchase_lines
), keyed AS (
    SELECT l.*, EXISTS (SELECT 1 FROM rev r WHERE r.folio = l.receipt_key AND r.fec_recibo = l.rcvdt) AS hit
    FROM l WHERE l.receipt_key IN (SELECT folio FROM rev)
), c AS (
    SELECT receipt_key, count(*) FILTER (WHERE NOT hit) AS collisions FROM keyed GROUP BY receipt_key
)
SELECT k.line_seq, k.receipt_key AS folio, year(k.rcvdt)::VARCHAR || '-T' || quarter(k.rcvdt)::VARCHAR AS quarter, c.collisions
FROM keyed k JOIN c USING (receipt_key) WHERE k.hit
