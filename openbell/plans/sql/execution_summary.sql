-- requires: broker_executions
SELECT order_id, first(symbol ORDER BY received_at, msg_id) AS symbol, count(*) AS n_fills, sum(shares) AS shares,
  CASE WHEN sum(shares) <> 0 THEN sum(shares * price) / sum(shares) END AS vwap,
  min(received_at) AS first_fill_at, max(received_at) AS last_fill_at
FROM broker_executions GROUP BY order_id
