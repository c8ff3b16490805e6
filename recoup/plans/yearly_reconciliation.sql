-- Per receipt year of the reviewed list: receipts, detail lines found, receipts without detail, adjusted variance and quarters.
WITH rows AS (
    SELECT folio, fec_recibo,
           coalesce(diferencia_ajustada,
                    CASE WHEN regexp_full_match(regexp_replace(diferencia, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN regexp_replace(diferencia, '^\s+|\s+$', '', 'g')::DOUBLE END, 0) AS v
    FROM delivered_claims
), rev AS (
    SELECT folio, fec_recibo, max(v) AS variance FROM rows GROUP BY folio, fec_recibo
), l AS (
    SELECT rcvdt,
           '11004'
           || right('0000' || coalesce(regexp_replace(regexp_replace(strnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), ''), 4)
           || right('00000000' || coalesce(regexp_replace(regexp_replace(rcvnbr, '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)\.0$', '\1'), ''), 8) AS receipt_key
    FROM purchase_lines
), d AS (
    SELECT receipt_key AS folio, rcvdt AS fec_recibo, count(*) AS n FROM l GROUP BY ALL
), j AS (
    SELECT r.*, coalesce(d.n, 0) AS n FROM rev r LEFT JOIN d ON r.folio = d.folio AND r.fec_recibo = d.fec_recibo
)
SELECT year(fec_recibo)::INTEGER AS year, count(*) AS receipts, sum(n)::BIGINT AS detail_lines,
       count(*) FILTER (WHERE n = 0) AS receipts_without_detail, round_even(sum(variance), 2) AS adjusted_variance,
       coalesce(list_sort(list_distinct(list('T' || quarter(fec_recibo)::VARCHAR) FILTER (WHERE fec_recibo IS NOT NULL))), []) AS quarters
FROM j GROUP BY 1
