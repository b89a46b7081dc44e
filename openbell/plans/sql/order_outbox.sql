-- requires: order_backfill
SELECT strftime(as_of, '%Y-%m-%d') || ':' || company || ':' || action AS order_key, as_of,
       company AS symbol, action, quantity, 'MKT' AS order_type, 'STK' AS security_type,
       'SMART' AS exchange, 'SMART' AS primary_exchange, 'USD' AS currency
FROM order_backfill
