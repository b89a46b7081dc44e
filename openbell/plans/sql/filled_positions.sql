-- requires: broker_event_ingest, broker_executions
WITH sides AS (
  SELECT order_id, upper(arg_min(action, (received_at, msg_id))) AS side
  FROM broker_event_ingest WHERE kind = 'openOrder' AND order_id IS NOT NULL GROUP BY order_id)
SELECT e.symbol,
  coalesce(sum(e.shares) FILTER (WHERE s.side = 'BUY'), 0) AS bought,
  coalesce(sum(e.shares) FILTER (WHERE s.side = 'SELL'), 0) AS sold,
  coalesce(sum(e.shares) FILTER (WHERE s.side = 'BUY'), 0) - coalesce(sum(e.shares) FILTER (WHERE s.side = 'SELL'), 0) AS net_shares,
  count(*) FILTER (WHERE s.side IS NULL OR s.side NOT IN ('BUY', 'SELL')) AS unmatched_fills
FROM broker_executions e LEFT JOIN sides s ON s.order_id = e.order_id
GROUP BY e.symbol
