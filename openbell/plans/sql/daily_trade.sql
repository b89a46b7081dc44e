-- requires: signals_mean_model
WITH a AS (
  SELECT * FROM signals_mean_model
  WHERE as_of <= DATE '2024-06-03'
    AND date = (SELECT max(date) FROM signals_mean_model WHERE as_of <= DATE '2024-06-03')),
h AS (
  SELECT company, sum(n) AS held FROM (
    SELECT company, num_shares AS n FROM buy_trades WHERE date < DATE '2024-06-03'
    UNION ALL SELECT company, -num_shares FROM sell_trades WHERE date < DATE '2024-06-03') GROUP BY company)
SELECT a.company, a.action,
  CAST(CASE WHEN a.action = 'buy' THEN 100 ELSE coalesce(h.held, 0) END AS BIGINT) AS quantity,
  CAST(coalesce(h.held, 0) AS BIGINT) AS holding_before
FROM a LEFT JOIN h ON h.company = a.company
WHERE a.action = 'buy' OR coalesce(h.held, 0) > 0
