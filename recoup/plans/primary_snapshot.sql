-- Best single download per tax ID, the years it misses and the requests whose years it covers.
WITH l AS (
    SELECT upper(regexp_replace(rfc, '^\s+|\s+$', '', 'g')) AS tax_id, request_id,
           CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(year, '^\s+|\s+$', '', 'g')::INTEGER END AS year
    FROM invoice_lines
), req AS (
    SELECT tax_id, request_id, count(DISTINCT year) AS n_years, count(*) AS n_rows,
           coalesce(list_sort(list_distinct(list(year) FILTER (WHERE year IS NOT NULL))), []) AS years
    FROM l GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY n_years DESC, n_rows DESC,
                                 CASE WHEN regexp_full_match(request_id, '[0-9]+') THEN request_id::DECIMAL(38, 0) END ASC NULLS LAST,
                                 request_id ASC) AS rk
    FROM req
), p AS (
    SELECT tax_id, request_id AS primary_request, years AS primary_years FROM ranked WHERE rk = 1
), o AS (
    SELECT r.tax_id,
           list_sort(list_distinct(flatten(list(r.years)))) AS all_years,
           list_sort(list(r.request_id) FILTER (WHERE r.rk > 1 AND len(list_filter(r.years, lambda y: NOT list_contains(p.primary_years, y))) = 0)) AS redundant
    FROM ranked r JOIN p USING (tax_id) GROUP BY r.tax_id
)
SELECT p.tax_id, p.primary_request, p.primary_years::INTEGER[] AS primary_years,
       list_sort(list_filter(o.all_years, lambda y: NOT list_contains(p.primary_years, y)))::INTEGER[] AS missing_years,
       coalesce(o.redundant, [])::VARCHAR[] AS redundant_requests
FROM p JOIN o USING (tax_id)
