-- requires: conformed_bars
-- Every landed bar with the first validation rule it breaks (null when valid).
SELECT bar_id, date, company, landed_at, cents,
  CASE WHEN raw_open IS NULL THEN 'null_open'
       WHEN isnan(raw_open) OR isinf(raw_open) THEN 'bad_open'
       WHEN cents IS NULL THEN 'out_of_range'
       WHEN company IS NULL OR company NOT IN (SELECT short_name FROM companies) THEN 'unknown_company'
       WHEN isodow(date) > 5 OR date IN (SELECT day FROM holidays WHERE day IS NOT NULL) THEN 'not_trading_day'
  END AS reason
FROM conformed_bars
