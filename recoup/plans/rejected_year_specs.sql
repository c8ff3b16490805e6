-- Download request rows rejected by the year-spec rules, with the reason.
WITH r AS (
    SELECT rfc, fechas, upper(regexp_replace(rfc, '^\s+|\s+$', '', 'g')) AS tax_id, regexp_replace(fechas, '^\s+|\s+$', '', 'g') AS spec
    FROM download_requests
    WHERE NOT (regexp_replace(coalesce(rfc, ''), '^\s+|\s+$', '', 'g') = '' AND regexp_replace(coalesce(fechas, ''), '^\s+|\s+$', '', 'g') = '')
), p AS (
    SELECT *, coalesce(regexp_full_match(spec, '([0-9]+)\s*-\s*([0-9]+)'), false) AS is_range,
           TRY_CAST(regexp_extract(spec, '^([0-9]+)\s*-\s*([0-9]+)$', 1) AS BIGINT) AS lo,
           TRY_CAST(regexp_extract(spec, '^([0-9]+)\s*-\s*([0-9]+)$', 2) AS BIGINT) AS hi
    FROM r
), y AS (
    SELECT *, CASE WHEN NOT is_range THEN list_transform(list_filter(string_split_regex(coalesce(spec, ''), '[\s,]+'), lambda t: t <> ''),
                                                        lambda t: CASE WHEN regexp_full_match(t, '[0-9]{4}') THEN t::BIGINT END) END AS years
    FROM p
), c AS (
    SELECT rfc, fechas,
           CASE WHEN coalesce(tax_id, '') = '' THEN 'blank_tax_id'
                WHEN is_range AND lo > hi THEN 'reversed_range'
                WHEN is_range AND (lo IS NULL OR hi IS NULL OR lo < 2014 OR hi > 2026) THEN 'year_out_of_range'
                WHEN NOT is_range AND coalesce(list_bool_or(list_transform(years, lambda v: v IS NULL OR v < 2014 OR v > 2026)), false) THEN 'year_out_of_range'
           END AS reason
    FROM y
)
SELECT rfc, fechas, reason FROM c WHERE reason IS NOT NULL
