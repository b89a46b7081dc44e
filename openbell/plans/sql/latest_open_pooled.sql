-- requires: price_ingest
SELECT date, company, open FROM price_ingest WHERE date <= DATE '2024-12-31'
ORDER BY date DESC, company ASC LIMIT 1
