-- requires: price_ingest
SELECT company, min(open) AS lo, max(open) AS hi, count(*) AS n_prices FROM price_ingest GROUP BY company
