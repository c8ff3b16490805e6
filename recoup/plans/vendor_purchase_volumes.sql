-- Ledger lines per cleaned vendor code.
SELECT coalesce(regexp_replace(regexp_replace(vndnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS vendor_id, count(*) AS lines
FROM purchase_lines GROUP BY 1
