-- requires: price_ingest
WITH t AS (SELECT 'buy' AS side, * FROM buy_trades UNION ALL SELECT 'sell' AS side, * FROM sell_trades)
SELECT t.side, t.date, t.company, t.num_shares,
  (SELECT max(p.date) FROM price_ingest p WHERE p.company = t.company AND p.date <= t.date) AS price_date,
  (SELECT arg_max(p.open, p.date) FROM price_ingest p WHERE p.company = t.company AND p.date <= t.date) AS open
FROM t
