-- Per tax ID, over the chosen request of each year: issuer, years, lines, distinct invoices and issue date range.
WITH l AS (
    SELECT *, upper(regexp_replace(rfc, '^\s+|\s+$', '', 'g')) AS tax_id,
           CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(year, '^\s+|\s+$', '', 'g')::INTEGER END AS y
    FROM invoice_lines
), req AS (
    SELECT tax_id, request_id, count(DISTINCT y) AS n_years, count(*) AS n_rows FROM l GROUP BY ALL
), chosen AS (
    SELECT tax_id, y, request_id FROM (
        SELECT p.tax_id, p.y, p.request_id,
               row_number() OVER (PARTITION BY p.tax_id, p.y ORDER BY r.n_years DESC, r.n_rows DESC,
                                  CASE WHEN regexp_full_match(p.request_id, '[0-9]+') THEN p.request_id::DECIMAL(38, 0) END ASC NULLS LAST,
                                  p.request_id ASC) AS rk
        FROM (SELECT DISTINCT tax_id, request_id, y FROM l WHERE y IS NOT NULL) p JOIN req r USING (tax_id, request_id)
    ) WHERE rk = 1
)
SELECT tax_id, max(emisor) AS issuer, list_sort(list_distinct(list(y)))::INTEGER[] AS years, count(DISTINCT y)::INTEGER AS year_count,
       count(*) AS lines,
       count(DISTINCT CASE WHEN regexp_replace(coalesce(uuid, ''), '^\s+|\s+$', '', 'g') <> '' THEN uuid END) AS invoices,
       min(fecha_emision) AS first_issue, max(fecha_emision) AS last_issue
FROM l JOIN chosen USING (tax_id, y, request_id)
GROUP BY tax_id
