WITH days AS (SELECT DISTINCT date, company FROM (SELECT date, company FROM buy_trades UNION ALL SELECT date, company FROM sell_trades))
SELECT d.date, d.company,
  CAST(coalesce((SELECT sum(num_shares) FROM buy_trades b WHERE b.company = d.company AND b.date <= d.date), 0)
     - coalesce((SELECT sum(num_shares) FROM sell_trades s WHERE s.company = d.company AND s.date <= d.date), 0) AS BIGINT) AS num_shares
FROM days d
