-- Each delivered claim with receipt year and quarter, claimable amount (adjusted when its run has adjustments) and reason.
WITH r AS (
    SELECT path, bool_or(diferencia_ajustada IS NOT NULL) AS adjusted FROM delivered_claims GROUP BY path
), c AS (
    SELECT d.*, r.adjusted, regexp_replace(observaciones_auditor, '^\s+|\s+$', '', 'g') AS note,
           regexp_replace(diferencia, '^\s+|\s+$', '', 'g') AS dt
    FROM delivered_claims d JOIN r USING (path)
)
SELECT path, folio, year(fec_recibo)::INTEGER AS year, quarter(fec_recibo)::INTEGER AS quarter,
       CASE WHEN adjusted THEN diferencia_ajustada
            ELSE coalesce(CASE WHEN regexp_full_match(dt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN dt::DOUBLE END, 0) END AS claimable,
       CASE WHEN coalesce(note, '') <> '' AND NOT starts_with(note, '#') THEN note
            WHEN ajuste_aplicado < -0.005 THEN 'Diferencia de costos (parcialmente compensada)'
            ELSE 'Diferencia de costos' END AS reason
FROM c
