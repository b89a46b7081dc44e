-- requires: price_ingest
SELECT date, company,
  CAST(count(*) OVER w AS INTEGER) AS window_rows, min(open) OVER w AS lo, max(open) OVER w AS hi
FROM price_ingest
WINDOW w AS (PARTITION BY company ORDER BY date ROWS BETWEEN 39 PRECEDING AND CURRENT ROW)
