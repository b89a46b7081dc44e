-- requires: price_ingest
SELECT as_of, company, lags FROM (
  SELECT date AS as_of, company,
         list_reverse(list(open) OVER (PARTITION BY company ORDER BY date
                                       ROWS BETWEEN 39 PRECEDING AND CURRENT ROW)) AS lags
  FROM price_ingest)
WHERE len(lags) = 40
