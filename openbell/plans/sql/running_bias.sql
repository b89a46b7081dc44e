-- requires: forecast_residuals
SELECT date, company,
  CAST(coalesce(sum(residual) OVER w, 0) AS DECIMAL(25,2)) AS residual_sum,
  count(residual) OVER w AS residual_count,
  CASE WHEN count(residual) OVER w > 0
       THEN CAST(sum(residual) OVER w AS DOUBLE) / count(residual) OVER w END AS bias
FROM forecast_residuals
WINDOW w AS (PARTITION BY company ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
