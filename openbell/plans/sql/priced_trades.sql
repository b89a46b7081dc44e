-- requires: price_ingest
SELECT t.side, t.date, t.company, t.num_shares, p.open, CAST(t.num_shares * p.open AS DECIMAL(38,2)) AS value
FROM (SELECT 'buy' AS side, * FROM buy_trades UNION ALL SELECT 'sell' AS side, * FROM sell_trades) t
LEFT JOIN price_ingest p ON p.date = t.date AND p.company = t.company
