-- requires: priced_trades
SELECT CAST(1000 - coalesce(sum(value) FILTER (WHERE side = 'buy' AND open IS NOT NULL), 0)
            + coalesce(sum(value) FILTER (WHERE side = 'sell' AND open IS NOT NULL), 0) AS DECIMAL(38,2)) AS cash,
       count(open) AS priced_rows, count(*) - count(open) AS unpriced_rows
FROM priced_trades
