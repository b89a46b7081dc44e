SELECT b.company, CAST(b.bought - s.sold AS BIGINT) AS num_shares
FROM (SELECT company, sum(num_shares) AS bought FROM buy_trades GROUP BY company) b
JOIN (SELECT company, sum(num_shares) AS sold FROM sell_trades GROUP BY company) s ON b.company = s.company
