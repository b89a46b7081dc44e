-- requires: price_ingest, missing_price_days
SELECT c.short_name AS company, c.active, min(p.date) AS first_day, max(p.date) AS last_day,
  count(p.date) AS n_prices,
  (SELECT count(*) FROM missing_price_days m WHERE m.company = c.short_name) AS n_missing,
  count(p.date) >= 40 AS forecastable
FROM companies c LEFT JOIN price_ingest p ON p.company = c.short_name
GROUP BY c.short_name, c.active
