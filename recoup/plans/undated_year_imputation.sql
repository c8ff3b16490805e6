-- A year for every line: own receipt year, else first dated line of its receipt group, else of its invoice, else nearest earlier, else nearest later line of the vendor.
WITH l AS (
    SELECT line_seq,
           coalesce(regexp_replace(regexp_replace(vndnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS vendor_id,
           CASE WHEN coalesce(regexp_replace(regexp_replace(rcvnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') <> ''
                THEN coalesce(regexp_replace(regexp_replace(strnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '')
                     || coalesce(regexp_replace(regexp_replace(rcvnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') END AS grp,
           nullif(coalesce(regexp_replace(regexp_replace(invnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), ''), '') AS inv,
           year(rcvdt) AS own
    FROM purchase_lines
), g AS (
    SELECT vendor_id, grp, arg_min(own, line_seq) AS grp_year FROM l WHERE grp IS NOT NULL AND own IS NOT NULL GROUP BY ALL
), i AS (
    SELECT vendor_id, inv, arg_min(own, line_seq) AS inv_year FROM l WHERE inv IS NOT NULL AND own IS NOT NULL GROUP BY ALL
), s AS (
    SELECT l.line_seq, l.vendor_id, coalesce(l.own, g.grp_year, i.inv_year) AS y
    FROM l LEFT JOIN g ON l.vendor_id = g.vendor_id AND l.grp = g.grp
           LEFT JOIN i ON l.vendor_id = i.vendor_id AND l.inv = i.inv
)
SELECT line_seq,
       coalesce(y,
                last_value(y IGNORE NULLS) OVER (PARTITION BY vendor_id ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                first_value(y IGNORE NULLS) OVER (PARTITION BY vendor_id ORDER BY line_seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))::INTEGER AS year
FROM s
