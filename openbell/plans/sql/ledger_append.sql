-- requires: order_backfill
SELECT action AS side, as_of AS date, company, quantity AS num_shares FROM order_backfill o
WHERE NOT EXISTS (
  SELECT 1 FROM buy_trades b WHERE o.action = 'buy' AND b.date = o.as_of AND b.company = o.company
  UNION ALL
  SELECT 1 FROM sell_trades s WHERE o.action = 'sell' AND s.date = o.as_of AND s.company = o.company)
