SELECT coalesce(b.company, s.company) AS company,
       CAST(coalesce(b.bought, 0) - coalesce(s.sold, 0) AS BIGINT) AS num_shares
FROM (SELECT company, sum(num_shares) AS bought FROM buy_trades GROUP BY company) b
FULL JOIN (SELECT company, sum(num_shares) AS sold FROM sell_trades GROUP BY company) s ON b.company = s.company
