-- requires: forecast_residuals, price_ingest
WITH b AS (
  SELECT r.*,
    CAST(coalesce(sum(residual) OVER w, 0) * 100 AS HUGEINT) AS s,
    count(residual) OVER w AS n
  FROM forecast_residuals r
  WINDOW w AS (PARTITION BY company ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
x AS (
  SELECT b.*, CAST(model_predicted * 100 AS HUGEINT) * greatest(n, 1) - s AS num, greatest(n, 1) AS d,
         CAST(p.open * 100 AS HUGEINT) AS o
  FROM b LEFT JOIN price_ingest p ON p.date = b.as_of AND p.company = b.company)
SELECT date, company, as_of, model_predicted, residual,
  CAST(CAST(sign(num) * ((2 * abs(num) + d) // (2 * d)) AS DECIMAL(38,0)) / 100 AS DECIMAL(15,2)) AS boosted_prediction,
  CASE WHEN o IS NOT NULL AND num > o * d THEN 'buy' ELSE 'sell' END AS action
FROM x
