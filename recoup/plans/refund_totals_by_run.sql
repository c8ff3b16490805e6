-- Per delivered run with refunds: total applied and first and last refund date.
SELECT path, round_even(sum(abs(ajuste_aplicado)), 2) AS applied, min(fecha_primer_ajuste) AS first_refund, max(fecha_ultimo_ajuste) AS last_refund
FROM delivered_claims GROUP BY path HAVING bool_or(ajuste_aplicado IS NOT NULL AND ajuste_aplicado <> 0)
