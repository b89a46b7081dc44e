-- requires: price_ingest
SELECT company, max(date) AS date, arg_max(open, date) AS open
FROM price_ingest WHERE date <= DATE '2024-12-31' GROUP BY company
