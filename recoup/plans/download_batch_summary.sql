-- Per download batch: successes, empty results, failures with the last two failed tax IDs, seconds and rows.
WITH l AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_replace(batch_position, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN regexp_replace(batch_position, '^\s+|\s+$', '', 'g')::BIGINT END AS pos,
           CASE WHEN regexp_full_match(regexp_replace(elapsed_seconds, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(elapsed_seconds, '^\s+|\s+$', '', 'g')::DOUBLE END AS sec,
           CASE WHEN regexp_full_match(regexp_replace(parquet_rows, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN regexp_replace(parquet_rows, '^\s+|\s+$', '', 'g')::BIGINT END AS nrows
    FROM download_log
), f AS (
    SELECT batch_file, rfc, row_number() OVER (PARTITION BY batch_file ORDER BY pos DESC NULLS LAST) AS n FROM l WHERE status = 'error'
), lf AS (
    SELECT batch_file, list(rfc ORDER BY n DESC) AS last_failed FROM f WHERE n <= 2 GROUP BY batch_file
)
SELECT l.batch_file, count(*) FILTER (WHERE status IN ('downloaded', 'downloaded_after_recovery')) AS ok,
       count(*) FILTER (WHERE status = 'sin_valores') AS empty, count(*) FILTER (WHERE status = 'error') AS failed,
       coalesce(any_value(lf.last_failed), []::VARCHAR[]) AS last_failed,
       round_even(sum(sec), 1) AS total_seconds, round_even(avg(sec), 1) AS mean_seconds, coalesce(sum(nrows), 0)::BIGINT AS rows
FROM l LEFT JOIN lf USING (batch_file) GROUP BY l.batch_file
