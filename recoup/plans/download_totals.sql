-- Totals across download batches; each tax ID's last success counted once for time and rows.
WITH l AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_replace(batch_position, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN regexp_replace(batch_position, '^\s+|\s+$', '', 'g')::BIGINT END AS pos,
           CASE WHEN regexp_full_match(regexp_replace(elapsed_seconds, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(elapsed_seconds, '^\s+|\s+$', '', 'g')::DOUBLE END AS sec,
           CASE WHEN regexp_full_match(regexp_replace(parquet_rows, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN regexp_replace(parquet_rows, '^\s+|\s+$', '', 'g')::BIGINT END AS nrows
    FROM download_log
), last_ok AS (
    SELECT rfc, first({'sec': sec, 'nrows': nrows} ORDER BY batch_file DESC, pos DESC NULLS LAST, sec DESC NULLS LAST, nrows DESC NULLS LAST) AS last
    FROM l WHERE status IN ('downloaded', 'downloaded_after_recovery') GROUP BY rfc
)
SELECT (SELECT count(*) FROM l) AS attempts,
       (SELECT count(*) FROM l WHERE status IN ('downloaded', 'downloaded_after_recovery')) AS ok,
       (SELECT count(*) FROM l WHERE status = 'sin_valores') AS empty,
       (SELECT count(*) FROM l WHERE status = 'error') AS failed,
       (SELECT sum(sec) FROM l) AS total_seconds,
       count(*) AS tax_ids, round_even(avg(last.sec), 1) AS mean_seconds, coalesce(sum(last.nrows), 0)::BIGINT AS rows
FROM last_ok
