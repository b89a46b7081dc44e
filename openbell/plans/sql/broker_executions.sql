-- requires: broker_event_ingest
SELECT exec_id,
  arg_min(received_at, (received_at, msg_id)) AS received_at, arg_min(order_id, (received_at, msg_id)) AS order_id,
  arg_min(symbol, (received_at, msg_id)) AS symbol, arg_min(shares, (received_at, msg_id)) AS shares,
  arg_min(price, (received_at, msg_id)) AS price, arg_min(msg_id, (received_at, msg_id)) AS msg_id
FROM broker_event_ingest
WHERE kind = 'execDetails' AND order_id IS NOT NULL AND exec_id IS NOT NULL AND shares IS NOT NULL AND price IS NOT NULL
GROUP BY exec_id
