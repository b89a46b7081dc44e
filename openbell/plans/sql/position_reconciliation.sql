-- requires: filled_positions, positions_full
SELECT coalesce(p.company, f.symbol) AS company,
       CAST(coalesce(p.num_shares, 0) AS BIGINT) AS booked_shares,
       coalesce(f.net_shares, 0.0) AS filled_shares,
       coalesce(p.num_shares, 0) - coalesce(f.net_shares, 0.0) AS difference
FROM positions_full p FULL JOIN (SELECT * FROM filled_positions WHERE symbol IS NOT NULL) f
  ON p.company = f.symbol
