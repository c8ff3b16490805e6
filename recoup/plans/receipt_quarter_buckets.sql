-- Receipt quarter of each line within 2020-01-01 .. 2026-01-31, with bucket bounds clipped to that range.
WITH l AS (
    SELECT line_seq, CASE WHEN rcvdt BETWEEN DATE '2020-01-01' AND DATE '2026-01-31' THEN rcvdt END AS d FROM purchase_lines
)
SELECT line_seq,
       CASE WHEN d IS NOT NULL THEN year(d)::VARCHAR || '-T' || quarter(d)::VARCHAR END AS quarter,
       CASE WHEN d IS NOT NULL THEN greatest(date_trunc('quarter', d)::DATE, DATE '2020-01-01') END AS bucket_start,
       CASE WHEN d IS NOT NULL THEN least((date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE, DATE '2026-01-31') END AS bucket_end
FROM l
