SELECT 'buy' AS side, company, CAST(sum(num_shares) AS BIGINT) AS total, count(*) AS trades FROM buy_trades GROUP BY company
UNION ALL
SELECT 'sell' AS side, company, CAST(sum(num_shares) AS BIGINT) AS total, count(*) AS trades FROM sell_trades GROUP BY company
