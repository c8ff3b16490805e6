-- Download request year specs expanded to one row per (tax ID, year); 2026 added where 2025 is asked for.
WITH r AS (
    SELECT upper(regexp_replace(rfc, '^\s+|\s+$', '', 'g')) AS tax_id, regexp_replace(fechas, '^\s+|\s+$', '', 'g') AS spec
    FROM download_requests
    WHERE NOT (regexp_replace(coalesce(rfc, ''), '^\s+|\s+$', '', 'g') = '' AND regexp_replace(coalesce(fechas, ''), '^\s+|\s+$', '', 'g') = '')
), p AS (
    SELECT tax_id, spec, coalesce(regexp_full_match(spec, '([0-9]+)\s*-\s*([0-9]+)'), false) AS is_range,
           TRY_CAST(regexp_extract(spec, '^([0-9]+)\s*-\s*([0-9]+)$', 1) AS BIGINT) AS lo,
           TRY_CAST(regexp_extract(spec, '^([0-9]+)\s*-\s*([0-9]+)$', 2) AS BIGINT) AS hi
    FROM r
), y AS (
    SELECT tax_id, is_range, lo, hi,
           CASE WHEN is_range THEN CASE WHEN lo <= hi AND lo >= 2014 AND hi <= 2026 THEN range(lo, hi + 1) END
                ELSE list_transform(list_filter(string_split_regex(coalesce(spec, ''), '[\s,]+'), lambda t: t <> ''),
                                    lambda t: CASE WHEN regexp_full_match(t, '[0-9]{4}') THEN t::BIGINT END) END AS years
    FROM p
), ok AS (
    SELECT tax_id, years FROM y
    WHERE coalesce(tax_id, '') <> ''
      AND CASE WHEN is_range THEN lo <= hi AND lo >= 2014 AND hi <= 2026
               ELSE NOT coalesce(list_bool_or(list_transform(years, lambda v: v IS NULL OR v < 2014 OR v > 2026)), false) END
), e AS (
    SELECT tax_id, unnest(years) AS year FROM ok
)
SELECT DISTINCT tax_id, year::INTEGER AS year FROM e
UNION
SELECT DISTINCT tax_id, 2026 FROM e WHERE year = 2025
