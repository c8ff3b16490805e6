-- One row: rows, archive members and archives of the downloaded extract.
SELECT sum(n)::BIGINT AS rows, count(*) AS members, count(DISTINCT zip_name) AS archives
FROM (SELECT zip_name, csv_name, count(*) AS n FROM invoice_lines GROUP BY zip_name, csv_name)
