-- One request per (tax ID, year): most distinct years, then most rows, then lowest request ID as a number, then as text.
WITH l AS (
    SELECT upper(regexp_replace(rfc, '^\s+|\s+$', '', 'g')) AS tax_id, request_id,
           CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(year, '^\s+|\s+$', '', 'g')::INTEGER END AS year
    FROM invoice_lines
), req AS (
    SELECT tax_id, request_id, count(DISTINCT year)::INTEGER AS years_in_request, count(*) AS rows_in_request FROM l GROUP BY ALL
), pairs AS (
    SELECT DISTINCT tax_id, request_id, year FROM l WHERE year IS NOT NULL
), ranked AS (
    SELECT p.tax_id, p.year, p.request_id, r.years_in_request, r.rows_in_request,
           row_number() OVER (PARTITION BY p.tax_id, p.year
                              ORDER BY r.years_in_request DESC, r.rows_in_request DESC,
                                       CASE WHEN regexp_full_match(p.request_id, '[0-9]+') THEN p.request_id::DECIMAL(38, 0) END ASC NULLS LAST,
                                       p.request_id ASC) AS rk
    FROM pairs p JOIN req r USING (tax_id, request_id)
)
SELECT tax_id, year, request_id, years_in_request, rows_in_request FROM ranked WHERE rk = 1
