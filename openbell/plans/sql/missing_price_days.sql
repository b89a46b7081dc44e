-- requires: price_ingest, calendar
WITH spans AS (SELECT company, min(date) AS first_day, max(date) AS last_day FROM price_ingest GROUP BY company)
SELECT s.company, c.day FROM spans s JOIN calendar c ON c.day > s.first_day AND c.day < s.last_day
WHERE c.is_trading
  AND NOT EXISTS (SELECT 1 FROM price_ingest p WHERE p.company = s.company AND p.date = c.day)
