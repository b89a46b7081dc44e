-- requires: broker_event_ingest
SELECT order_id,
  arg_max(status, (received_at, msg_id)) AS status, arg_max(filled, (received_at, msg_id)) AS filled,
  arg_max(remaining, (received_at, msg_id)) AS remaining,
  arg_max(last_fill_price, (received_at, msg_id)) AS last_fill_price,
  max(received_at) AS status_at, count(*) AS n_status
FROM broker_event_ingest WHERE kind = 'orderStatus' AND order_id IS NOT NULL GROUP BY order_id
