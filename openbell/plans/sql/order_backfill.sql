-- requires: signals_mean_model
-- Orders by stepping through each company's signals one at a time.
WITH RECURSIVE s AS (
  SELECT as_of, date, company, action,
         row_number() OVER (PARTITION BY company ORDER BY date) AS k
  FROM signals_mean_model),
walk(company, k, as_of, date, action, quantity, holding) AS (
  SELECT company, k, as_of, date, action,
         CASE WHEN action = 'buy' THEN 100 ELSE 0 END,
         CASE WHEN action = 'buy' THEN 100 ELSE 0 END
  FROM s WHERE k = 1
  UNION ALL
  SELECT s.company, s.k, s.as_of, s.date, s.action,
         CASE WHEN s.action = 'buy' THEN 100 WHEN w.holding > 0 THEN w.holding ELSE 0 END,
         CASE WHEN s.action = 'buy' THEN w.holding + 100 WHEN w.holding > 0 THEN 0 ELSE w.holding END
  FROM walk w JOIN s ON s.company = w.company AND s.k = w.k + 1)
SELECT as_of, date, company, action, CAST(quantity AS BIGINT) AS quantity, CAST(holding AS BIGINT) AS holding_after
FROM walk WHERE quantity > 0
