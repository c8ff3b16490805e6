-- Audit period label of each vendor from the receipt years present in its ledger.
WITH y AS (
    SELECT coalesce(regexp_replace(regexp_replace(vndnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), '') AS vendor_id,
           list_sort(list_distinct(list(year(rcvdt)))) AS years
    FROM purchase_lines GROUP BY 1
)
SELECT vendor_id,
       CASE WHEN len(years) = 0 THEN '2020-2025'
            WHEN len(years) = 1 THEN years[1]::VARCHAR
            WHEN years[len(years)] - years[1] + 1 = len(years) THEN years[1]::VARCHAR || '-' || years[len(years)]::VARCHAR
            ELSE array_to_string(years, ', ') END AS label,
       years::INTEGER[] AS years
FROM y
