-- Per vendor of the findings history: first and latest claimable amount, change since first and distinct entries.
WITH e AS (SELECT DISTINCT * FROM findings_history),
v AS (
    SELECT proveedor,
           first(monto_reclamable ORDER BY fecha ASC, monto_reclamable ASC NULLS FIRST) AS first_amount,
           first(monto_reclamable ORDER BY fecha DESC, monto_reclamable DESC NULLS LAST) AS latest_amount,
           count(*) AS revisions
    FROM e GROUP BY proveedor
)
SELECT proveedor, first_amount, latest_amount, round_even(latest_amount - first_amount, 2) AS change, revisions FROM v
