-- VAT and excise amounts backed out of the invoice total, flagged when the copied amount differs by more than 0.02.
WITH l AS (
    SELECT line_seq, coalesce(totfactura, 0) AS total, coalesce(poriva_edi, 0) AS vat_rate, coalesce(impiva_edi, 0) AS vat,
           coalesce(prieps_edi, 0) AS excise_rate, coalesce(imieps_edi, 0) AS excise
    FROM purchase_lines
), c AS (
    SELECT *, CASE WHEN vat_rate > 0 THEN total / (1 + vat_rate) * vat_rate ELSE 0 END AS control_vat,
              CASE WHEN excise_rate > 0 THEN total / (1 + excise_rate) * excise_rate ELSE 0 END AS control_excise
    FROM l
)
SELECT line_seq, control_vat, abs(vat - control_vat) > 0.02 AS vat_flag, control_excise, abs(excise - control_excise) > 0.02 AS excise_flag FROM c
