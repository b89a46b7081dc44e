-- requires: price_ingest
SELECT date, company, open FROM price_ingest ORDER BY date DESC, company ASC
