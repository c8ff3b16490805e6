-- Legacy control figures beside each line; nulls count as 0 and a figure whose divisor is 0 is 0.
WITH l AS (
    SELECT line_seq,
           coalesce(regexp_replace(regexp_replace(vndnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS vendor_id,
           coalesce(regexp_replace(regexp_replace(strnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '')
           || coalesce(regexp_replace(regexp_replace(rcvnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS store_receipt,
           coalesce(canfac_edi, 0) AS canfac, coalesce(fact_empaq, 0) AS pack, coalesce(can_rec, 0) AS qty,
           coalesce(poitmgrscst, 0) AS gross, coalesce(poitmnetcst, 0) AS net, coalesce(ctonto_edi, 0) AS inv_cost
    FROM purchase_lines
), d AS (
    SELECT *, CASE WHEN gross <> 0 THEN 100 - 100 * net / gross ELSE 0 END AS discount_pct FROM l
), s AS (
    SELECT *, (CASE WHEN pack <> 0 THEN gross / pack ELSE 0 END) * (1 - discount_pct / 100) AS system_unit_cost FROM d
), b AS (
    SELECT *, CASE WHEN inv_cost > 0 AND inv_cost < system_unit_cost THEN inv_cost ELSE system_unit_cost END AS best_cost FROM s
)
SELECT line_seq, canfac * pack - qty AS qty_gap, discount_pct, system_unit_cost, best_cost,
       best_cost * qty * 1.16 AS best_amount, inv_cost - best_cost AS cost_gap,
       CASE WHEN pack <> 0 THEN inv_cost / pack ELSE 0 END AS piece_cost,
       sum(best_cost * qty * 1.16) OVER (PARTITION BY vendor_id, store_receipt) AS group_amount
FROM b
