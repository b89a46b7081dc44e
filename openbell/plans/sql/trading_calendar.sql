-- requires: calendar
SELECT c.day, CAST(isodow(c.day) AS INTEGER) AS weekday, c.is_trading,
       (SELECT min(n.day) FROM calendar n WHERE n.day > c.day AND n.is_trading) AS next_trading_day
FROM calendar c WHERE c.day BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'
