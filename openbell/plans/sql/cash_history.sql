-- requires: priced_trades
WITH d AS (
  SELECT date, CAST(coalesce(sum(value) FILTER (WHERE side = 'buy'), 0) AS DECIMAL(38,2)) AS day_buys,
         CAST(coalesce(sum(value) FILTER (WHERE side = 'sell'), 0) AS DECIMAL(38,2)) AS day_sells
  FROM priced_trades WHERE open IS NOT NULL GROUP BY date)
SELECT date, CAST(1000 + sum(day_sells - day_buys) OVER (ORDER BY date) AS DECIMAL(38,2)) AS cash, day_buys, day_sells
FROM d
