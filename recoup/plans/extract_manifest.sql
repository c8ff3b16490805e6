-- Rows and column count per downloaded archive member.
SELECT zip_name, csv_name, TRY_CAST(regexp_extract(csv_name, '20[0-9]{2}') AS INTEGER) AS year, count(*) AS rows, 19 AS columns
FROM invoice_lines GROUP BY zip_name, csv_name
