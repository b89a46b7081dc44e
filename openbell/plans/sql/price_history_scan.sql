-- requires: price_ingest
SELECT date, company, open FROM price_ingest
WHERE date >= DATE '2023-01-01' AND date < DATE '2024-01-01'
  AND company IN (SELECT short_name FROM companies)
