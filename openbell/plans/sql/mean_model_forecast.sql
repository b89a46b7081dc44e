-- requires: price_ingest, calendar
WITH w AS (
  SELECT date AS as_of, company,
         count(*) OVER f AS n, CAST(sum(open) OVER f * 100 AS HUGEINT) AS s
  FROM price_ingest
  WINDOW f AS (PARTITION BY company ORDER BY date ROWS BETWEEN 39 PRECEDING AND CURRENT ROW))
SELECT as_of,
       (SELECT min(c.day) FROM calendar c WHERE c.day > w.as_of AND c.is_trading) AS date,
       company,
       CAST(CAST(sign(s) * ((2 * abs(s) + 40) // 80) AS DECIMAL(38,0)) / 100 AS DECIMAL(15,2)) AS model_predicted
FROM w WHERE n = 40
